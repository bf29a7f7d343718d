"""Code-list parsing and the dimensions built from it, on a small invented code-list text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from borderstar.plans import labels

# Invented code-list text in the format of the real file: two value blocks, a visa comment, and noise.
SAMPLE = [
    "/* REGION - some values are invalid; see below */",
    "value regionl",
    "   7 = 'NORTHLAND, REP. OF'",
    "   0 = 'INVALID: ST. ELSEWHERE'",
    "  42 = 'No Country Code (42)' ;",
    "value $gatel",
    "  'AAA' = 'ALDER BAY, SA (BPS)'",
    "  'BBB' = 'KING''S FORD, UPPER, SB   '",
    "  'CC ' = 'CEDAR/ELM'",
    "  '007' = 'No PORT Code (7)'",
    ";",
    "/* I94VISA - two categories:",
    "   1 = Work",
    "   2 = Leisure",
    "*/",
]


def _lines(spark, texts, crlf=False, tabs=False):
    rows = []
    for i, t in enumerate(texts):
        if tabs:
            t = t.replace(" = ", "\t=\t")
        if crlf:
            t = t + "\r"
        rows.append((i + 1, t))
    return spark.createDataFrame(rows, "line_no long, text string")


@pytest.mark.parametrize("crlf,tabs", [(False, False), (True, False), (False, True)])
def test_entries(spark, crlf, tabs):
    got = labels.extract_value_labels(_lines(spark, SAMPLE, crlf, tabs)).collect()
    rows = sorted((r.format_name, r.code, r.label, r.line_no) for r in got)
    assert rows == sorted([
        ("regionl", "7", "NORTHLAND, REP. OF", 3),
        ("regionl", "0", "INVALID: ST. ELSEWHERE", 4),
        ("regionl", "42", "No Country Code (42)", 5),
        ("$gatel", "AAA", "ALDER BAY, SA (BPS)", 7),
        ("$gatel", "BBB", "KING'S FORD, UPPER, SB   ", 8),
        ("$gatel", "CC ", "CEDAR/ELM", 9),
        ("$gatel", "007", "No PORT Code (7)", 10),
        ("i94visa", "1", "Work", 13),
        ("i94visa", "2", "Leisure", 14),
    ])


def test_ports_and_countries(spark):
    lab = labels.extract_value_labels(_lines(spark, SAMPLE))
    ports = lab.where("format_name = '$gatel'").withColumn("format_name", F.lit(labels.PORT_FORMAT))
    got = sorted(tuple(r) for r in labels.build_ports(ports).collect())
    assert got == [("AAA", "ALDER BAY", "SA"), ("BBB", "KINGS FORD UPPER", "SB"), ("CC", "CEDAR - ELM", None)]
    countries = lab.where("format_name = 'regionl'").withColumn("format_name", F.lit(labels.COUNTRY_FORMAT))
    got = sorted(tuple(r) for r in labels.build_countries(countries).collect())
    assert got == [(0, "ST ELSEWHERE"), (7, "NORTHLAND")]
    cats = sorted(tuple(r) for r in labels.build_visa_categories(lab).collect())
    assert cats == [(1, "Work"), (2, "Leisure")]


def test_value_word_in_comment_and_unterminated_block(spark):
    texts = [
        "/* the values below */",
        "value $x",
        "  'A' = 'one'",
        "  'B' = 'semi;colon inside quotes'",
        "  'C' = 'three' ;",
        "  'D' = 'after the end'",
    ]
    got = sorted((r.code, r.label) for r in labels.extract_value_labels(_lines(spark, texts)).collect())
    assert got == [("A", "one"), ("B", "semi;colon inside quotes"), ("C", "three")]


def test_unclosed_block_ends_at_the_next(spark):
    texts = ["value a", " 1 = 'one'", "value $b", " 'X' = 'x'", ";", "value c", " 2 = 'two'"]
    got = labels.extract_value_labels(_lines(spark, texts)).collect()
    assert sorted((r.format_name, r.code, r.line_no) for r in got) == [("$b", "X", 4), ("a", "1", 2), ("c", "2", 7)]


def test_real_code_list_blocks(spark, sf001):
    from borderstar.sources import read_table

    dims = labels.label_dimensions(read_table(spark, sf001, "label_lines"))
    states = dims["states"]
    assert states.where("state_id = '99'").count() == 0
    assert states.count() == states.select("state_id").distinct().count()
    modes = {r.mode_id: r.mode_name for r in dims["modes"].collect()}
    assert modes[9] == "Not reported" and set(modes) == {1, 2, 3, 9}
    assert dims["visa_categories"].count() == 3
    ports = dims["ports"]
    bad = ports.where(
        "port_id IN ('XXX','888','UNK','ZZZ') OR port_name LIKE '%#%' OR port_name LIKE '%.%' OR port_name LIKE '%  %'"
    )
    assert bad.count() == 0
