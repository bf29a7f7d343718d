"""Periodic runs, web archives and collocations against plain versions, on small texts invented for the tests."""

from __future__ import annotations

import hashlib
import io
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from borderstar.llm import periodic_runs, phrases, warc
from borderstar.llm.staging import ship_package
from borderstar.sources.workspace import work_dir


@pytest.fixture(scope="module", autouse=True)
def package(spark):
    ship_package(spark)


def plain_runs(text):
    """Every run of at least four periods, found by trying all periods, and the text without the repeats."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, runs = len(words), []
    for q in range(1, n // 4 + 1):
        a = 0
        while a + q < n:
            b = a
            while b + q < n and words[b] == words[b + q]:
                b += 1
            run = words[a : b + q]
            if len(run) >= max(6, 4 * q) and all(run[p:] != run[:-p] for p in range(1, q)):
                runs.append((a, len(run), q))
            a = b + 1
    runs.sort()
    kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + length for s, length, q in runs)]
    return n, runs, " ".join(kept)


def repetitive(rng):
    parts = []
    for _ in range(rng.randint(0, 6)):
        parts += [rng.choice("aAbcdé"[: rng.choice([2, 3, 6])]) for _ in range(rng.randint(1, 9))] * rng.choice([1, 1, 2, 3, 4, 5, 9])
    return rng.choice(["", " ", "\n"]) + rng.choice([" ", "  ", "\t\n"]).join(parts)


def test_runs_equal_those_of_all_periods(spark):
    rng = random.Random(9)
    texts = [None, "", " \n ", "a " * 5, "a " * 6, "x" * 10_000, "a b " * 30_000, "one two three " * 9 + "end", *(repetitive(rng) for _ in range(400))]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "b b b b b b b", "x"), (3, "a " * 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(5)
    found = defaultdict(list)
    for r in periodic_runs.periodic_runs(docs).collect():
        found[r.doc_id].append((r.n_words, [tuple(x) for x in r.runs], r.collapsed))
    assert found.pop(None) == [(7, [(0, 7, 1)], "b")]
    assert found[3] == [plain_runs(texts[3])] * 2
    texts[6] = None
    assert found.pop(6) == [(60_000, [(0, 60_000, 2)], "a b")]
    assert {i: found[i][0] for i in found} == {i: plain_runs(t) for i, t in enumerate(texts) if i != 6}


def test_run_report_names_the_strongest_run(spark):
    # two runs of as many periods, then a stronger one
    text = "a a a a a a x b c b c b c b c b c b c y d d d d d d d"
    docs = spark.createDataFrame([(1, text), (2, text[:37]), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert rows[1][1:6] == (3, 20, 7, 1, 7000)
    assert rows[2][1:6] == (2, 0, 6, 1, 6000)
    assert rows[3][1:6] == (0, None, None, None, None)
    listed = "".join(f"{s},{n},{p}\n" for s, n, p in plain_runs(text)[1])
    assert rows[1].runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert rows[1].collapsed_sha256 == hashlib.sha256(b"a x b c y d").hexdigest()
    assert rows[3].runs_sha256 == rows[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


PAGES = [
    (1, "http://a.example/\r\nX-Added: b", None), (2, None, "x" * 120), (3, "u", "x" * 120), (None, "u", "x" * 120),
    (3, "u", "x" * 120), (4, "u", "short"), (5, "u", "short"), (6, "u", "ö" * 90_000), (7, "u", "\r\n\r\nWARC/1.1\r\n" * 30),
    (8, "u", "ö" * 90_000), (9, "u", ""),
]


def test_archived_pages_come_back(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload string").repartition(2)
    archives = warc.write_archives(pages, work_dir(spark, "archives"), chunk_bytes=1000, archive_bytes=500)
    assert archives.count() > 2
    found = Counter(tuple(r) for r in warc.page_records(archives).collect())
    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        same = [p for p, _, h in PAGES if h == html and p is not None]
        first = min(same) if len(payload) >= 100 and min(same) != page_id else None
        kind = "response" if first is None else "revisit"
        expected[page_id, len(payload), hashlib.sha256(payload).hexdigest(), kind, first, True if first is None else None] += 1
    assert found == expected
    chunks = warc.read_archives(archives, chunk_bytes=777).where("record_type = 'response' AND record_id LIKE 'urn:page:6:%'").orderBy("chunk_no").collect()
    assert b"".join(c.chunk for c in chunks).decode() == PAGES[7][2] and max(len(c.chunk) for c in chunks) == 777
    seen = b""
    for number, c in enumerate(chunks):
        seen += c.chunk
        assert (c.chunk_no, c.payload_bytes, c.payload_digest) == (number, len(seen), hashlib.sha256(seen).hexdigest())


def test_archives_of_no_pages(spark):
    archives = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), work_dir(spark, "archives"))
    assert warc.page_records(archives).count() == 0


def test_other_and_damaged_records():
    """Records as other tools write them: plain files, folded fields, payloads without an HTTP header."""
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Target-URI: http://a\r\n  b\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    [row] = warc.records_of(io.BytesIO(record))
    assert row == ("urn:x:1", "resource", "http://a b", None, 0, b"hello", 5, hashlib.sha256(b"hello").hexdigest(), True, None)
    with pytest.raises(EOFError):
        list(warc.records_of(io.BytesIO(record[:-6])))
    with pytest.raises(ValueError):
        list(warc.records_of(io.BytesIO(b"something else\r\n")))


def plain_collocations(rows, top, max_words, min_count, cover):
    """Counts every phrase of every language in dictionaries."""
    total, count = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, max_words + 1):
                count[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, n in count.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= min_count}
        covered = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= cover * n[p[i : i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((10**6 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top, max_words, shards", [(2000, 3, 3), (7, 4, 2)])
def test_collocations_equal_plain_counts(spark, top, max_words, shards):
    rng = random.Random(3)
    words = ["the", "The", "new", "york", "é", "of", "a-b", "x" * 50, "times", "ß"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n"]) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    rows = [(t, rng.choice(["en", "de", None, "und", ""])) for t in texts] + [(None, "en"), ("", "en"), ("only here", "fr"), (" ".join(["new york times"] * 3000), "en")]
    rows += rows[:40]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, key int").repartition(4)
    found = phrases.collocations(docs, top=top, max_words=max_words, min_count=4, cover_percent=50, shards=shards)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, top, max_words, 4, 50)


def test_collocations_of_nothing(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert phrases.collocations(spark.range(3).select(F.lit(None).cast("string").alias("text"), F.lit("en").alias("lang"))).count() == 0


def test_counts_beyond_64_bits(spark):
    """Scores of phrases that occur billions of times; the products have up to 40 digits."""
    big = 3_000_000_000_000
    row = spark.range(1).select(F.lit(big).alias("a"), F.lit(2 * big + 1).alias("l"), F.lit(big).alias("r"))
    assert row.select(phrases.cohesion("a", "l", "r")).first()[0] == 10**6 * big * big // ((2 * big + 1) * big)
