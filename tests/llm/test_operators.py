"""The text operators against plain versions of themselves, on small texts invented for the tests."""

from __future__ import annotations

import base64
import gzip
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from borderstar.llm import (
    byte_pairs,
    fingerprints,
    labelled,
    language_model,
    metric_tree,
    near_duplicates,
    packing,
    passage_quality,
    pseudonyms,
    secret_scan,
    toxicity,
)
from borderstar.llm.labelled import in_fold
from borderstar.llm.queries import tokenizer_file
from borderstar.llm.staging import ship_package
from borderstar.llm.words import shingle_sets

SCHEMA = "doc_id long, text string, bucket string, score string"


def prose(rng, n):
    return " ".join("".join(rng.choice(["ba", "lo", "mi", "ter", "on"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Ordinary, empty, null, repeated, nearly equal and very long texts."""
    rng = random.Random(4)
    base = prose(rng, 300).split()
    near = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in (10, 150, 290)]
    return [" ".join(base), *near, " ".join(base), None, "", "   ", "one two", "One TWO", prose(rng, 40_000), "x" * 20_000, *(prose(rng, 60) for _ in range(20))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as documents; further columns have names that the operators use themselves."""
    ship_package(spark)
    rows = [(i, t, "b", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", "b", "s")], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark, texts):
    return spark.createDataFrame([(i, i % 2, i % 2) for i in range(len(texts))], "doc_id long, toxic int, quality int")


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = [set(s.tolist()) for s in shingle_sets(texts)]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert got[None].component_id is None and got[None].kept
    left = {r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()}
    assert left == {None, *group}


def test_large_buckets_are_compared_in_blocks(docs, texts, monkeypatch):
    plain = {tuple(r) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK", 1)
    assert {tuple(r) for r in near_duplicates.near_duplicate_groups(docs).collect()} == plain


def test_jaccard_estimate_is_close():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 1 << 62, 3000).astype(np.uint64), rng.integers(0, 1 << 62, 600).astype(np.uint64)
    b = np.concatenate((a[:2400], b))
    x, y = near_duplicates.registers(a), near_duplicates.registers(b)
    counts = [np.array([n], float) for n in (3000, 3000, (x > y).sum(), (x < y).sum())]
    assert abs(near_duplicates.estimate_jaccard(*counts)[0] - 2400 / 3600) < 0.1
    assert (near_duplicates.registers(np.concatenate((a, b))) == np.maximum(x, y)).all()


def test_secrets_are_found_through_layers(spark):
    secret = "password=abcdef123456XYZ"  # invented
    once = base64.b64encode(secret.encode()).decode()
    packed = base64.b64encode(gzip.compress(once.encode())).decode()
    cases = {secret: 1, "password%3Dabcdef123456XYZ": 1, r"password=abcdef123456XYZ": 1, once: 1, packed: 1, "password=short": 0, "": 0}
    for text, n in cases.items():
        before = "plain words first "
        openly, spans, _ = secret_scan.scan(before + text + " and after")
        assert len({s for s in spans if s[1] == 0}) == n, text
        assert all(s[0] >= len(before) and s[2] <= len(before + text) for s in spans)
        assert set(openly) <= set(spans)
        assert "abcdef123456XYZ" not in secret_scan.masked(before + text, spans)


def test_secrets_are_found_in_damaged_and_doubled_escapes():
    # an invented secret
    secret = "password=abcdef123456XYZ"
    percent, hexed, coded = ("".join(form.format(ord(c)) for c in f"a {secret} b") for form in ("%{:02X}", r"\x{:02x}", r"\u{:04x}"))
    cases = [
        percent + "%E9" + percent, hexed + r"\xff", r"\ud800" + coded, coded.replace("\\", "\\\\"), r"password\\u003dabcdef123456XYZ",
        r"\"password\": \"abcdef123456XYZ\"", r"\\\"password\\\":\\\"abcdef123456XYZ\\\"", "password&quot;:&quot;abcdef123456XYZ&quot;",
        "password&amp;quot;:&amp;quot;abcdef123456XYZ", "password&equals;abcdef123456XYZ",
    ]
    for text in cases:
        spans = [s for s in secret_scan.scan(f"see {text} end")[1] if s[1] == 0]
        assert spans and all(4 <= a < b <= 4 + len(text) for a, _, b in spans), text
    start, _, end = secret_scan.scan("%C3%A9%F0%9F%98%80%FF%20" + percent)[1][0]
    assert (start, end) == (24 + 6, 24 + 6 + 3 * len(secret))


def test_openly_standing_secrets_equal_the_plain_patterns(texts):
    # invented credentials
    rng = random.Random(8)
    parts = ["password", "PassWD", "api_key", "apikey", "token", "secret", "=", ":", " ", '"', "'", "AKIA", "ABCDEF012345", "abcdef0123456789", "0a1b2c3d", "-_/+", "\n", "é", "%3D"]
    kinds = [
        (r"""(?a:(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12), ("AKIA[A-Z0-9]+", 0, 18), ("[0-9a-f]+", 0, 16),
    ]
    for text in [t or "" for t in texts] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(3000)]:
        plain = [(m.start(), k, m.end()) for k, (pattern, group, least) in enumerate(kinds) for m in re.finditer(pattern, text) if len(m.group(group)) >= least]
        assert secret_scan.scan(text)[0] == sorted(plain)


@pytest.mark.parametrize("width", [64, 70, 76])
@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\n> ", r"\n"])
def test_secrets_are_found_across_wrapped_lines(width, line_end):
    # an invented secret among invented words
    noise = prose(random.Random(7), 60)
    for words in (noise[:40], noise[:52], noise):
        plain = f"{words} password=abcdef123456XYZ {noise}".encode()
        for data in (plain, gzip.compress(plain)):
            run = base64.b64encode(data).decode()
            wrapped = line_end.join(run[i : i + width] for i in range(0, len(run), width))
            for before, after in (("see ", ""), (f"-----BEGIN CERTIFICATE-----{line_end}", f"{line_end}-----END CERTIFICATE-----"), ("", "\nand more words")):
                text = before + wrapped + after
                spans = [s for s in secret_scan.scan(text)[1] if s[1] == 0]
                assert spans and all(len(before) <= a < b <= len(before + wrapped) for a, _, b in spans)
                if data is plain:
                    found = "".join(text[min(s[0] for s in spans) : max(s[2] for s in spans)].split(line_end))
                    assert found in run and len(found) >= 32


def test_secrets_are_found_in_long_and_undecodable_passages():
    # an invented secret among random bytes
    secret, noise = b" password=abcdef123456XYZ ", random.Random(3).randbytes(1_700_000)
    encode, compress = base64.b64encode, gzip.compress
    nested = compress(encode(noise + secret + noise[:99]))
    cases = {
        "after long data": compress(b"notes: " + encode(compress(encode(noise) + secret)) + b" end"),
        "in long data": nested, "wrapped": compress(b"see\n" + base64.encodebytes(nested) + b"end"),
        "after a bad byte": compress(b"caf\xe9" + b" words" * 300_000 + secret), "second member": compress(b"first") + compress(secret),
        "plain with a bad byte": b"caf\xe9 and" + secret, "control character": b"\x01 and" + secret,
        "UTF-16": secret.decode().encode("utf-16"), "big-endian": secret.decode().encode("utf-16-be"), "UTF-32": secret.decode().encode("utf-32"),
    }
    lost = [name for name, data in cases.items() if not any(kind == 0 for _, kind, _ in secret_scan.scan("see " + encode(data).decode() + " end")[1])]
    assert lost == []


def test_scan_keeps_every_row(docs, texts):
    assert secret_scan.scan_secrets(docs).count() == len(texts) + 1
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert [masked[i] for i in range(len(texts))] == texts


def test_fingerprints_compare_with_the_next_document(docs, texts):
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    order = list(range(len(texts) - 1, -1, -1))
    for i, following in zip(order, [*order[1:], order[0]]):
        text, after = texts[i] or "", texts[following] or ""
        cut = len(text) // 3
        assert got[i].fingerprint == fingerprints.fingerprint(text).hex()
        assert got[i].edited_fingerprint == fingerprints.fingerprint(text[: len(text) - cut] + after[:cut]).hex()
    assert got[0].fingerprint == got[4].fingerprint and got[None].n_chars == 5


def test_matches_of_near_copies(docs):
    got = {r.doc_id: r.match_id for r in fingerprints.match_documents(docs).collect()}
    assert {i: got.get(i) for i in (1, 2, 3, 4, 9)} == {1: 0, 2: 0, 3: 0, 4: 0, 9: 8}


@pytest.mark.parametrize("block", [4, 512])
def test_matches_equal_all_pairs(spark, monkeypatch, block):
    """Form letters are less alike to the first of them than some are to each other."""
    monkeypatch.setattr(fingerprints, "BLOCK", block)
    ship_package(spark)
    rng = random.Random(5)
    form, texts = prose(rng, 300), []
    for _ in range(12):
        own = prose(rng, 55)
        texts += [form + own + prose(rng, n) for n in (0, 4, 30)]
    sets = [set(np.concatenate(list(fingerprints.byte_shingles(t))).tolist()) for t in texts]
    alike = {(i, j): len(sets[i] & sets[j]) / len(sets[i] | sets[j]) for i in range(len(texts)) for j in range(i)}
    query = fingerprints.match_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 0.9)
    got = {r.doc_id: (r.match_id, r.jaccard) for r in query.collect()}
    assert len(got) == len(texts) and {i for i, (m, _) in got.items() if m is not None} == {i for (i, _), x in alike.items() if x >= 0.9}
    assert all(m is None or abs(alike[i, m] - x) < 1e-9 for i, (m, x) in got.items())
    assert any(m is not None and alike.get((i, 0), 1) < 0.9 for i, (m, _) in got.items())


def test_packing_holds_every_token_once(docs, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    pieces = sorted(packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).where("doc_id IS NOT NULL").collect(), key=lambda r: (r.doc_id, r.start))
    for i, own in itertools.groupby(pieces, lambda r: r.doc_id):
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1]
    lengths = {}
    for p in packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).orderBy("sequence_id", "offset").collect():
        assert p.offset == lengths.get(p.sequence_id, 0)
        lengths[p.sequence_id] = p.offset + p.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in lengths.values())


def test_hilbert_curve_visits_neighbours():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    path = points[np.argsort(packing.hilbert_keys(points, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_byte_pairs_equal_the_tokenizer(docs, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for r in byte_pairs.encode_documents(docs, tokenizer_file("byte_bpe_50k.json")).where("doc_id IS NOT NULL").collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert r.decoded == text


def test_halves_join_to_the_whole_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    encode, rng = byte_pairs.TreeEncoder(tokenizer, leaf=5, window=1), random.Random(2)
    for _ in range(500):
        text = "".join(rng.choice("aeinorst") for _ in range(rng.randint(1, 80)))
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "PAGE", 8)
    rng = np.random.default_rng(5)
    vectors = [*rng.normal(size=(300, 6)), *np.ones((60, 6))]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (500, [1.0, None]), (600, [float("nan")] * 6), (None, [9.0] * 6)]
    ship_package(spark)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(2)
    whole = np.floor(np.array(vectors) * 1024)
    got = metric_tree.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect()
    for q, own in itertools.groupby(got, lambda r: r.query_id):
        scores = whole @ whole[q]
        best = sorted((i for i in range(len(vectors)) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert [(r.vec_id, r.score) for r in own] == [(i, int(scores[i])) for i in best]
    assert len(got) == 18 * 5


def test_copies_of_the_queries_are_not_broadcast(spark, capsys):
    """There is one copy for each place with trees, so they outgrow the memory of the driver long before the vectors do."""
    ship_package(spark)
    table = spark.range(40).selectExpr("id AS vec_id", "array(id / 7, 1.0D) AS embedding")
    metric_tree.nearest_vectors(table, F.col("vec_id") % 20 == 0).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("scale", [1 << 10, 1 << 17, 1 << 31])
def test_products_of_large_vectors_are_exact(scale):
    """Up to 2**53 floating-point sums are exact, up to 2**63 the scores fit, and beyond that they count as the largest."""
    rng = np.random.default_rng(6)
    vectors = np.floor(rng.uniform(20, 90, size=(400, 64)) * scale)
    largest = float(np.sqrt((vectors**2).sum(axis=1)).max()) * (1 + 1e-12)
    tree = metric_tree.build_tree(np.arange(400), vectors, largest)
    for q in range(0, 400, 40):
        scores = [min(sum(int(a) * int(b) for a, b in zip(v, vectors[q])), 2**63 - 1) for v in vectors]
        best = sorted(((s, -i) for i, s in enumerate(scores) if i != q), reverse=True)[:10]
        assert metric_tree.search(tree, q, vectors[q], 10, largest) == best


def test_language_model_equals_a_plain_one(docs, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: [*(t or "").translate(lower).split(), "<end>"] for i, t in enumerate(texts)}
    held_out = {i for i in tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    words, triples = Counter(), Counter()
    for t in [*(t for i, t in tokens.items() if i not in held_out), ["no", "id", "<end>"]]:
        words.update(t)
        triples.update(zip(["<outside>", "<start>", *t], ["<start>", *t], t))
    pairs = Counter((b, w) for _, b, w in triples)
    before = Counter(w for _, w in pairs)
    levels = []
    for counts in (triples, pairs, before):
        by = (0, *language_model.discounts(*(list(counts.values()).count(n) for n in (1, 2, 3, 4))))
        total, left = Counter(), Counter()
        for key, n in counts.items():
            context = key[:-1] if isinstance(key, tuple) else ()
            total[context] += n
            left[context] += by[min(n, 3)]
        levels.append((counts, by, total, left))

    def chance(*key):
        if not key:
            return 1 / (len(words) + 1)
        counts, by, total, left = levels[3 - len(key)]
        n, context = counts[key if len(key) > 1 else key[0]], key[:-1]
        return (n - by[min(n, 3)] + left[context] * chance(*key[1:])) / total[context] if total[context] else chance(*key[1:])

    for context in (("one", "two"), ("<outside>", "<start>"), ("<unseen>", "one")):
        assert abs(sum(chance(*context, w) for w in [*words, "<unseen>"]) - 1) < 1e-9
    for r in language_model.score_documents(docs, in_fold(7, 2)).where("doc_id IS NOT NULL").collect():
        t = tokens[r.doc_id]
        assert r.held_out == (r.doc_id in held_out) and (r.n_tokens, r.train_tokens) == (len(t), words.total())
        assert r.n_known == sum(words[w] > 0 for w in t)
        assert r.base_score == pytest.approx(sum(math.log10((words[w] + 1) / (words.total() + len(words) + 1)) for w in t))
        assert r.score == pytest.approx(sum(math.log10(chance(*key)) for key in zip(["<outside>", "<start>", *t], ["<start>", *t], t)))


def test_pseudonyms_keep_format_and_links(spark):
    # invented personal data
    text = "Card 4111 1111 1111 1111, not 4111 1111 1111 1112; born 1980-02-29 or 31/12/1999; +1 (724) 555-3457, ann.lee7@mail.example.com, 10.0.255.1"
    rows = [(1, text), (2, "again 10.0.255.1"), (3, None), (4, "nothing 12 here"), (5, "")]
    got = {r.doc_id: r for r in pseudonyms.pseudonymize(spark.createDataFrame(rows, "doc_id int, text string"), "key").collect()}
    new = got[1].text
    assert got[1].n_replaced == 6 and "4111 1111 1111 1112" in new and len(new) >= len(text) - 9
    for value in ("4111 1111 1111 1111", "1980-02-29", "31/12/1999", "724", "ann.lee7", "10.0.255.1"):
        assert value not in new
    assert got[2].text.split()[1] == new.split()[-1]
    assert [got[i].text for i in (3, 4, 5)] == [None, "nothing 12 here", ""] and got[3].n_replaced == 0


def test_pseudonyms_of_values_beside_others(spark):
    # invented personal data; the card numbers are the usual test numbers
    card, amex = "4111 1111 1111 1111", "3782-822463-10005"
    hidden = {
        f"{card} 12/25": card, f"{card} 123": card, f"7 {card}": card, f"1234 {card} 5": card, f"{amex} 1234": amex, "4111111111111111 123": "4111111111111111",
        f"{card} 5500 0000 0000 0004": card, f"{card} 1980-02-29": "1980-02-29", f"{card} 724 555 3457": "724 555 3457",
        "at 1980-02-29T10:00": "1980-02-29", "born 3/5/1980": "3/5/1980", "born 1980-2-9.": "1980-2-9", "on 12/31/1999": "12/31/1999", "am 3.5.1980": "3.5.1980",
    }
    kept = ["1990 1991 1992 1993 1994 1995", "4111 1111 1111 1112 123", "1980-02-29Test", "3/5/1980/2", "13/13/1980", "0.4111111111111111"]
    got = [r.text for r in pseudonymized(spark, [*hidden, *kept])]
    assert [t for t, value in zip(got, hidden.values()) if value in t] == []
    assert got[0].endswith(" 12/25") and got[1].endswith(" 123") and got[2].startswith("7 ") and got[9].endswith("T10:00")
    assert got[len(hidden) :] == kept


def test_values_are_linked_however_they_are_written(spark):
    # invented numbers; the card number is the usual test number
    cards = ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"]
    phones = ["724-555-3457", "(724) 555-3457", "724.555.3457", "724-5553457", "+1 724 555 3457", "+1 (724) 555-3457"]
    new = [r.text for r in pseudonymized(spark, [*cards, *phones])]
    shape = [re.sub("[0-9]", "#", t) for t in [*cards, *phones]]
    assert [re.sub("[0-9]", "#", t) for t in new] == shape
    digits = [re.sub("[^0-9]", "", t) for t in new]
    assert len(set(digits[:3])) == 1 and digits[0] != cards[1] and len({d[-10:] for d in digits[3:]}) == 1 and digits[3] != "7245553457"


def test_social_security_numbers_stay_valid(spark):
    # invented numbers
    valid = [f"{area:03}-{group:02}-{serial:04}" for area in (1, 665, 667, 899) for group in (1, 50, 99) for serial in range(1, 10000, 1111)]
    wrong = ["000-12-3456", "666-12-3456", "900-12-3456", "123-00-4567", "123-45-0000"]
    new = [r.text for r in pseudonymized(spark, [*valid, *wrong])]
    assert new[len(valid) :] == wrong and len({*new}) == len(new)
    assert all(re.fullmatch(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}", t) for t in new[: len(valid)])


def pseudonymized(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return pseudonyms.pseudonymize(rows, "key").orderBy("doc_id").collect()


def test_date_pseudonyms_are_a_permutation(spark):
    days = spark.range(0, 73049, 37).select(F.expr("date_format(date_add(DATE'1900-01-01', cast(id AS int)), 'yyyy-MM-dd')").alias("text"))
    new = pseudonyms.pseudonymize(days, "key")
    assert new.where("n_replaced = 1").select("text").distinct().count() == days.count()


def test_repeated_and_long_documents_do_not_enlarge_the_sample(spark):
    rows = [(i, f"text {i}") for i in range(40)] + [(0, "again")] * 500 + [(1, "text 1")] * 500 + [(50, "x" * (labelled.LONGEST + 1))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([(i, i % 2) for i in [*range(40), 50, 0, 0]], "doc_id long, toxic int")
    sample = labelled.labelled_sample(docs, known, "toxic", F.lit(False), 30)
    assert len(sample) == 40 and sample["text"].str.len().max() < 10
    assert len(labelled.labelled_sample(docs, known, "toxic", F.lit(False), 5)) <= 10


@pytest.mark.parametrize("score", [toxicity.score_toxicity, passage_quality.score_quality])
def test_classifiers_score_every_row(docs, labels, texts, score):
    for known in (labels, labels.where("false")):
        got = score(docs, known, in_fold(4, 2)).collect()
        assert len(got) == len(texts) + 1 and all(0 <= r.score <= 1 for r in got)
        assert score(docs.where("false"), known, in_fold(4, 2)).count() == 0


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="TEST_DATA_DIR is not set")
def test_classifiers_hold_on_unseen_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    for score, label, fold, least in ((toxicity.score_toxicity, "toxic", (4, 2), 0.9), (passage_quality.score_quality, "quality", (3, 1), 0.97)):
        unseen = score(docs, labels, in_fold(*fold)).where("held_out").join(labels, "doc_id")
        assert unseen.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_empty_tables(docs):
    none, files = docs.where("false"), [tokenizer_file(f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json")]
    results = [
        near_duplicates.near_duplicate_groups(none), secret_scan.scan_secrets(none), fingerprints.fingerprint_documents(none),
        packing.pack_documents(none, files[0]), byte_pairs.encode_documents(none, files[1]), pseudonyms.pseudonymize(none, "key"),
        language_model.score_documents(none, in_fold(7, 2)),
        metric_tree.nearest_vectors(none.selectExpr("doc_id AS vec_id", "array(1.0D) AS embedding"), F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
