"""Near duplicates where several rows share a doc_id, on texts invented for the test."""

from __future__ import annotations

from collections import Counter

from borderstar.llm import near_duplicates
from borderstar.llm.staging import ship_package


def text(start, n=60, changed=None):
    return " ".join(f"w{start + i if i != changed else 'x'}" for i in range(n))


def test_only_copies_go(spark):
    ship_package(spark)
    a, b, c = text(0), text(1000), text(2000)
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (4, None), (4, None), (4, ""), (None, a), (None, a), (5, text(2000, changed=59))]
    docs = spark.createDataFrame([(*r, "k") for r in rows], "doc_id int, text string, text_key string").repartition(4)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(tuple(r)[:2] for r in kept.collect()) == Counter([(1, a), (2, b), (3, c), (4, None), (4, ""), (None, a), (None, a)])


def test_each_text_of_an_id_keeps_its_links(spark):
    """Document 9 has two texts, each nearly that of another document."""
    ship_package(spark)
    rows = [(1, text(0)), (2, text(1000)), (9, text(0, changed=0)), (9, text(1000, changed=0)), (3, text(5000))]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found) == [(1, 1, True), (2, 2, True), (3, 3, True), (9, 1, False), (9, 2, False)]
