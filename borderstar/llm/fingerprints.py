"""Document fingerprints by MinHash, and matches between them.

A text's shingles are its runs of nine bytes (A-Z count as a-z). Each of 128 universal hash permutations keeps its
smallest shingle hash; the fingerprint holds the low byte of each. Two fingerprints agree in a position about as
often as the texts' Jaccard similarity, plus one time in 256 by chance, which the likeness takes off.

For matches, the fingerprints are cut into bands, and documents that agree in a whole band meet in a bucket. There each
is compared with all earlier ones; large buckets are cut into blocks, every two of which are compared in a task of their
own. Pairs whose likeness is in reach of the threshold are confirmed on the full texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borderstar.llm.staging import frame, partitions, runs, staged, whole_numbers
from borderstar.llm.words import _BASE, _CODES, _INVERSE, _power_table
from borderstar.operators.joins import broadcast_if_bounded

SHINGLE_BYTES = 9
PERMUTATIONS = 128
#: With 25 bands of 5, two texts at a similarity of 0.8 miss each other in every band with a chance of 5 in 100,000.
BAND = 5
BANDS = PERMUTATIONS // BAND
BLOCK = 512
#: The likeness may fall short of the threshold by this much (four standard errors) and still get the exact test.
MARGIN = 0.15
CHUNK = 1 << 18

_rng = np.random.default_rng(2)
_FACTORS = (_rng.integers(0, 1 << 32, PERMUTATIONS) | 1).astype(np.uint32)
_OFFSETS = _rng.integers(0, 1 << 32, PERMUTATIONS).astype(np.uint32)


def byte_shingles(text: str) -> Iterator[np.ndarray]:
    """32-bit hashes of all shingles of ``text``, in chunks; a shorter text is one shingle, an empty one has none."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    size = min(SHINGLE_BYTES, len(data))
    for at in range(0, len(data) - size + 1 if size else 0, CHUNK):
        block = data[at : at + CHUNK + size - 1]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_CODES[block] * _power_table(_BASE, len(block))[: len(block)], out=sums[1:])
        hashes = (sums[size:] - sums[:-size]) * _power_table(_INVERSE, len(block))[: len(block) - size + 1]
        yield ((hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: str) -> bytes:
    """The fingerprint of one text; all texts without characters share one."""
    low = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    for hashes in byte_shingles(text):
        for i in range(0, len(hashes), 1024):
            part = hashes[i : i + 1024]
            np.minimum(low, (_FACTORS[:, None] * part + _OFFSETS[:, None]).min(axis=1), out=low)
    return low.astype(np.uint8).tobytes()


def likeness(a: Sequence[bytes], b: Sequence[bytes]) -> np.ndarray:
    """Estimated Jaccard similarity, 0 to 1, of each pair of fingerprints."""
    x, y = (np.frombuffer(b"".join(v), np.uint8).reshape(-1, PERMUTATIONS) for v in (a, b))
    return np.clip(((x == y).mean(axis=1) - 1 / 256) / (1 - 1 / 256), 0.0, 1.0)


def _with_followers(docs: DataFrame) -> DataFrame:
    """Rows dealt so that each stands in a partition with the next in descending order of doc_id.

    Quantiles of the ids cut the table into buckets. The first row of each bucket is also sent, as a guest, to the
    bucket before it, and the very first to the last bucket. So the texts are shuffled once, whatever the ids are.
    """
    spark, n = docs.sparkSession, 4 * partitions(docs.sparkSession)
    ids = docs.select((-F.col("doc_id")).cast("double").alias("place"))
    cuts = sorted(set(ids.approxQuantile("place", [i / n for i in range(1, n)], 0.1 / n)))
    if cuts:
        splits = [-float("inf"), *cuts, float("inf")]
        docs = docs.withColumn("place", (-F.col("doc_id")).cast("double"))
        docs = Bucketizer(splits=splits, inputCol="place", outputCol="bucket", handleInvalid="keep").transform(docs)
        docs = docs.withColumn("bucket", F.col("bucket").cast("int")).drop("place")
    else:
        docs = docs.withColumn("bucket", F.lit(0))
    firsts = docs.groupBy("bucket").agg(F.max("doc_id").alias("doc_id")).where("doc_id IS NOT NULL").orderBy("bucket").collect()
    if not firsts:
        return docs.withColumn("guest", F.lit(0)).repartition("bucket").sortWithinPartitions("bucket")
    before = [(r["doc_id"], firsts[i - 1]["bucket"]) for i, r in enumerate(firsts)]
    hosts = F.broadcast(spark.createDataFrame(before, "doc_id long, host int"))
    guests = docs.join(hosts, "doc_id").select("doc_id", "text", F.col("host").alias("bucket"), F.lit(1).alias("guest"))
    rows = docs.select("doc_id", "text", "bucket", F.lit(0).alias("guest")).unionByName(guests)
    order = ["bucket", "guest", F.desc_nulls_last("doc_id"), "text"]
    return rows.repartition(partitions(spark), "bucket").sortWithinPartitions(*order)


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many characters from the start of ``following``."""
    cut = len(text) // 3
    return text[: len(text) - cut] + following[:cut]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints every row of ``docs(doc_id, text, ...)`` and an edited form of its text.

    The edited form ends with the start of the next document, in descending order of doc_id, the first following
    the last. Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint`` (lowercase hex),
    ``near_edited`` and ``near_next``: the likeness of a document's fingerprint to those of its edited form and of
    the next document. A null text counts as empty. Rows that share a doc_id follow each other in order of text; rows
    without one are last. A table of one row follows itself.
    """
    return _fingerprinted(docs).drop("text_key")


def _fingerprinted(docs: DataFrame) -> DataFrame:
    """The fingerprints with a digest of each text."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the row before, until its follower is known
        rows = []
        for batch in batches:
            for doc_id, text, bucket, guest in zip(whole_numbers(batch["doc_id"]), batch["text"], batch["bucket"], batch["guest"]):
                own = fingerprint(text)
                if held is not None and not held[3]:
                    rows.append(_row(*held[:3], *((text, own) if held[4] == bucket else ("", fingerprint("")))))
                    if len(rows) == 500:
                        yield frame(_compared(rows), schema)
                        rows = []
                held = (doc_id, text, own, guest, bucket)
        if held is not None and not held[3]:
            rows.append(_row(*held[:3], "", fingerprint("")))
        yield frame(_compared(rows), schema)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, text_key binary"
    typed = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return _with_followers(typed).mapInPandas(compare, schema)


def _row(doc_id: int | None, text: str, own: bytes, next_text: str, next_own: bytes) -> tuple:
    changed = edited(text, next_text)
    digest = hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest()
    key = hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest()
    return doc_id, len(text), digest, own, own if changed == text else fingerprint(changed), next_own, key


def _compared(rows: list[tuple]) -> list[tuple]:
    if not rows:
        return []
    ids, lengths, digests, own, changed, following, keys = zip(*rows)
    near_edited, near_next = likeness(own, changed).tolist(), likeness(own, following).tolist()
    return list(zip(ids, lengths, digests, (x.hex() for x in own), (x.hex() for x in changed), near_edited, near_next, keys))


def _shingle_set(text: str) -> np.ndarray:
    return np.unique(np.concatenate([*byte_shingles(text), np.zeros(0, np.uint32)]))


def _likely_pairs(bucket: pd.DataFrame, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """For places in a bucket, or in two of its blocks, the earlier texts that are likely matches, most alike first."""
    ids, blocks, band = bucket["doc_id"].to_numpy(), bucket["block"].to_numpy(), int(bucket["band"].iloc[0])
    prints = np.frombuffer(b"".join(bucket["print"]), np.uint8).reshape(-1, PERMUTATIONS)
    across = bucket["low"].iloc[0] != bucket["high"].iloc[0]
    for i in range(len(ids)):
        others = ((ids < ids[i]) & (blocks != blocks[i]) if across else ids < ids[i]).nonzero()[0]
        equal = prints[others] == prints[i]
        share = (equal.mean(axis=1) - 1 / 256) / (1 - 1 / 256)
        likely = (share >= least - MARGIN).nonzero()[0]
        # a pair is looked at only in the first band that it shares
        bands = equal[likely, : BANDS * BAND].reshape(len(likely), BANDS, BAND).all(axis=2)
        likely = likely[bands.argmax(axis=1) == band]
        if len(likely):
            yield i, others[likely[np.lexsort((ids[others[likely]], -share[likely]))]]


def _with_likely_match(bucket: pd.DataFrame, least: float) -> pd.DataFrame:
    """The rows of a bucket that may match another one by their fingerprints."""
    may_match = np.zeros(len(bucket), bool)
    for i, others in _likely_pairs(bucket, least):
        may_match[i] = may_match[others] = True
    return bucket[may_match]


def _bucket_matches(bucket: pd.DataFrame, least: float) -> list[tuple[bytes, int, float]]:
    """For texts of a bucket, or of two of its blocks, the most alike earlier one that is confirmed."""
    ids, keys, texts, sets = bucket["doc_id"].tolist(), bucket["text_key"].tolist(), bucket["text"].tolist(), {}
    matches = []
    for i, others in _likely_pairs(bucket, least):
        for j in others.tolist():
            for k in (i, j):
                if k not in sets:
                    sets[k] = _shingle_set(texts[k])
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if (jaccard := shared / (len(sets[i]) + len(sets[j]) - shared)) >= least:
                matches.append((keys[i], int(ids[j]), jaccard))
                break
    return matches


def match_documents(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The fingerprints of all documents, and for each an earlier one that it copies or nearly copies.

    To the columns of ``fingerprint_documents`` this adds ``match_id``, a smaller doc_id, and ``jaccard``, the similarity
    of the full texts, if it is ``least`` or more for any earlier document. Exact copies match the first of them. Of
    several near copies, one whose fingerprint is most alike counts. Null and empty texts match nothing.
    """
    spark = docs.sparkSession
    prints = staged(_fingerprinted(docs), "fingerprints")
    unique = staged(
        prints.where("doc_id IS NOT NULL AND n_chars > 0")
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id"), F.unhex(F.first("fingerprint")).alias("print")),
        "unique-texts",
    )
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.col("print").substr(i * BAND + 1, F.lit(BAND))))
    banded = unique.select("text_key", F.posexplode(bands).alias("band", "bucket"))
    members_hash = [F.bit_xor(F.xxhash64("text_key", F.lit(i))).alias(f"members_{i}") for i in (0, 1)]
    filled = banded.groupBy("bucket").agg(F.min("band").alias("band"), F.count("*").alias("size"), *members_hash).where("size > 1")
    # of buckets with the same members, the first shows all their pairs
    shared = staged(filled.groupBy("size", "members_0", "members_1").agg(F.min_by("bucket", "band").alias("bucket")).select("bucket", "size"), "buckets")
    members = staged(banded.join(shared, "bucket").withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int")), "members")
    rows = (
        members.join(unique.select("text_key", "doc_id", "print"), "text_key")
        .withColumn("block", F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("size", "blocks", "other")
    )
    key, schema = ["bucket", "low", "high"], "text_key binary, match_id long, jaccard double"

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition(partitions(spark), *key).sortWithinPartitions(*key)

    def sift(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bucket in runs(batches, key):
            if len(bucket) > 1 and len(found := _with_likely_match(bucket, least)):
                yield found

    # Most texts of a bucket share only its band, so the fingerprints decide which texts are worth sending there.
    likely = staged(dealt(rows).mapInPandas(sift, rows.schema), "likely-matches")
    wanted = staged(likely.select("text_key", "doc_id").distinct(), "wanted")
    typed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    full = typed.join(broadcast_if_bounded(wanted), "doc_id").where("unhex(sha2(text, 256)) = text_key")
    texts = full.select("text_key", "text").dropDuplicates(["text_key"])

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bucket in runs(batches, key):
            if len(bucket) > 1 and (found := _bucket_matches(bucket, least)):
                yield frame(found, schema)

    near = dealt(likely.join(texts, "text_key")).mapInPandas(match, schema)
    best = near.groupBy("text_key").agg(F.max(F.struct("jaccard", (-F.col("match_id")).alias("order"))).alias("best"))
    matched = unique.join(best, "text_key", "left").where("last_id > doc_id OR best IS NOT NULL").select("text_key", F.col("doc_id").alias("first_id"), "best")
    copy = F.col("doc_id") > F.col("first_id")
    return (
        prints.join(broadcast_if_bounded(staged(matched, "matches")), "text_key", "left")
        .withColumn("match_id", F.when(copy, F.col("first_id")).when(F.col("doc_id").isNotNull(), -F.col("best.order")))
        .withColumn("jaccard", F.when(copy, F.lit(1.0)).when(F.col("doc_id").isNotNull(), F.col("best.jaccard")))
        .drop("text_key", "first_id", "best")
    )
