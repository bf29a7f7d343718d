"""Near-duplicate groups of documents by SetSketch registers.

Each document's set of five-word shingles is summarised by registers: truncated minima of exponentially
distributed hashes, stored as exponents of a base slightly above 1. Registers of a union are the maxima of the
registers, and two sets agree in a register about as often as their Jaccard similarity. The steps:

1. Sketch every document and reduce documents with equal sets to one representative.
2. Cut the registers into bands; representatives that agree in a whole band meet in a bucket.
3. In each bucket estimate similarities from the registers by maximum likelihood, and confirm those in reach of
   the threshold on the full sets. A pair is looked at only in the first bucket that it shares, and not at all
   if confirmed links already join it, so a bucket yields fewer links than it has documents. Of buckets with the
   same documents only the first is opened.
4. Connect the links.

Large buckets are cut into blocks, and every two blocks are compared in a task of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borderstar.llm.components import connected_components
from borderstar.llm.staging import frame, partitions, release_memory, runs, staged, whole_numbers
from borderstar.llm.words import shingle_sets, slices
from borderstar.operators.joins import broadcast_if_bounded

REGISTERS = 256
BAND = 8
BANDS = REGISTERS // BAND
BASE = 1.001
RATE = 20.0
BLOCK = 512
#: Estimates may fall short of the threshold by this much (five standard errors) and still get the exact test.
MARGIN = 0.11

_rng = np.random.default_rng(20)
_FACTORS = (_rng.integers(0, 1 << 32, REGISTERS) | 1).astype(np.uint32)[:, None]
_OFFSETS = _rng.integers(0, 1 << 32, REGISTERS).astype(np.uint32)[:, None]


def registers(shingles: np.ndarray) -> np.ndarray:
    """The registers of one non-empty set of 64-bit shingle hashes."""
    low = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), 256):
        np.minimum(low, (_FACTORS * values[i : i + 256] + _OFFSETS).min(axis=1), out=low)
    exponential = -np.log1p(-(low + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def estimate_jaccard(n_a: np.ndarray, n_b: np.ndarray, above: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sets of known sizes.

    ``above`` and ``below`` count the registers in which the first set's value is larger and smaller. The
    likelihood has one maximum, which is found by halving the interval on the sign of its slope.
    """
    share_a, share_b = n_a / (n_a + n_b), n_b / (n_a + n_b)
    equal = REGISTERS - above - below
    step = (BASE - 1) / BASE

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-x * step) / np.log(BASE)

    def likelihood(j: np.ndarray) -> np.ndarray:
        p, q = chance(np.maximum(share_a - share_b * j, 1e-9)), chance(np.maximum(share_b - share_a * j, 1e-9))
        return above * np.log(p) + below * np.log(q) + equal * np.log(np.maximum(1 - p - q, 1e-12))

    low, high = np.zeros(len(share_a)), np.minimum(share_a / share_b, share_b / share_a)
    top = high.copy()
    for _ in range(14):
        mid = (low + high) / 2
        rising = likelihood(np.minimum(mid + 1e-5, top)) > likelihood(mid)
        low, high = np.where(rising, mid, low), np.where(rising, high, mid)
    return (low + high) / 2


def _sketch(shingles: np.ndarray) -> tuple[int, bytes | None, bytes | None]:
    if not len(shingles):
        return 0, None, None
    return len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), registers(shingles).tobytes()


def sketch_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, text_key, n_shingles``, a digest of its set, and its registers (null without words)."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            release_memory()
            for part in slices(batch["text"].tolist()):
                own = batch.iloc[part]
                sets = shingle_sets(own["text"].tolist())
                yield frame([(i, k, *_sketch(s)) for i, k, s in zip(whole_numbers(own["doc_id"]), own["text_key"].tolist(), sets)], schema)

    schema = "doc_id long, text_key long, n_shingles long, set_key binary, registers binary"
    return _typed(docs).mapInPandas(sketch, schema)


def _typed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a hash of the text, which tells apart different texts of one doc_id."""
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_key"))


def _bucket_links(bucket: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Confirmed links of one bucket, or of two of its blocks; at most one fewer than its documents."""
    ids, blocks, band = bucket["set_id"].tolist(), bucket["block"].to_numpy(), int(bucket["band"].iloc[0])
    sizes = bucket["n_shingles"].to_numpy(np.float64)
    sketches = np.frombuffer(b"".join(bucket["registers"]), np.uint16).reshape(len(ids), REGISTERS)
    across = bucket["low"].iloc[0] != bucket["high"].iloc[0]
    texts, sets, root = bucket["text"].tolist(), {}, list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def full_set(i: int) -> np.ndarray:
        if i not in sets:
            sets[i] = shingle_sets([texts[i]])[0]
        return sets[i]

    links = []
    for i in range(1, len(ids)):
        near = np.minimum(sizes[:i], sizes[i]) * 100 >= percent * np.maximum(sizes[:i], sizes[i])
        if across:
            near &= blocks[:i] != blocks[i]
        others = near.nonzero()[0]
        if not len(others):
            continue
        above, below = (sketches[i] > sketches[others]).sum(axis=1), (sketches[i] < sketches[others]).sum(axis=1)
        likely = REGISTERS - above - below >= (percent / 100 - 2 * MARGIN) * REGISTERS
        others, above, below = others[likely], above[likely], below[likely]
        guess = estimate_jaccard(np.full(len(others), sizes[i]), sizes[others], above, below)
        others = others[guess >= percent / 100 - MARGIN]
        same = (sketches[others] == sketches[i]).reshape(len(others), BANDS, BAND).all(axis=2)
        for j in others[same.argmax(axis=1) == band].tolist():
            if find(i) != find(j):
                a, b = full_set(i), full_set(j)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                if 100 * shared >= percent * (len(a) + len(b) - shared):
                    root[find(i)] = find(j)
                    links.append((ids[i], ids[j]))
    return links


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Groups documents linked by a Jaccard similarity of at least ``percent`` in five-word shingles.

    Returns one row per row of ``docs(doc_id, text, ...)``: ``doc_id, n_shingles, component_id, kept``, where the
    component is named by its smallest doc_id and only that document is kept. A text with fewer than five words
    has its whole word sequence as one shingle. A null or wordless text has no shingles and stays alone. Rows
    without a doc_id join no group and are kept. Repeated rows are equal sets, so they share a component. Different texts
    of one doc_id are compared each for itself, and may lie in different components.

    Two sets at the threshold miss each other in every band with a chance of 4 in 100,000; exact copies never do.
    """
    return _grouped(docs, percent).select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, first_text`` of each row: the last two name the first text of its group by
    doc_id and text_key, and are null for a row that joins no group."""
    spark = docs.sparkSession
    sketched = staged(sketch_documents(docs), "sketches")
    unique = staged(
        sketched.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "text_key", "n_shingles", "registers")).alias("first"))
        .select("set_key", F.xxhash64("set_key").alias("set_id"), "first.*"),
        "unique-sets",
    )
    banded = unique.select(
        "set_id",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(BANDS - 1)),
                lambda i: F.xxhash64(i, F.col("registers").substr(i * (2 * BAND) + 1, F.lit(2 * BAND))),
            )
        ).alias("band", "bucket"),
    )
    members_hash = [F.bit_xor(F.xxhash64("set_id", F.lit(i))).alias(f"members_{i}") for i in (0, 1)]
    filled = banded.groupBy("bucket").agg(F.min("band").alias("band"), F.count("*").alias("size"), *members_hash)
    alike = ["size", "members_0", "members_1"]
    shared = staged(filled.where("size > 1").groupBy(*alike).agg(F.min_by("bucket", "band").alias("bucket")).select("bucket", "size"), "buckets")
    members = staged(
        banded.join(shared, "bucket").withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int")), "members"
    )
    place = ["doc_id", "text_key"]
    candidates = unique.drop("set_key").join(members.select("set_id").distinct(), "set_id", "left_semi")
    wanted = broadcast_if_bounded(staged(candidates.select(*place), "wanted"))
    texts = _typed(docs).join(wanted, place, "left_semi")
    full = candidates.join(texts, place).drop(*place).dropDuplicates(["set_id"])
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    rows = (
        members.join(full, "set_id")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("size", "blocks", "other")
    )
    key = ["bucket", "low", "high"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release_memory()
        for bucket in runs(batches, key):
            if len(bucket) > 1 and (found := _bucket_links(bucket, percent)):
                yield frame(found, "src long, dst long")

    links = rows.repartition(partitions(spark), *key).sortWithinPartitions(*key).mapInPandas(link, "src long, dst long")
    linked = unique.select("set_key", "set_id", *place).join(connected_components(links).withColumnRenamed("id", "set_id"), "set_id", "left")
    linked = staged(linked.withColumn("component", F.coalesce("component", "set_id")), "linked-sets")
    firsts = linked.groupBy("component").agg(F.min(F.struct(*place)).alias("first"))
    groups = linked.select("set_key", "component").join(firsts, "component").select("set_key", "first")
    component = F.when(F.col("doc_id").isNotNull(), F.col("first"))
    return (
        sketched.drop("registers")
        .join(staged(groups, "components"), "set_key", "left")
        .select(*place, "n_shingles", component["doc_id"].alias("component_id"), component["text_key"].alias("first_text"))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group left, that with the smallest doc_id. Of a repeated row one stays.

    Different texts of one doc_id are judged each for itself. Rows without a doc_id all stay, and so do texts without words,
    but for repeats of the same doc_id.
    """
    key = "text_key"
    while key in docs.columns:
        key = f"_{key}"
    place = ["doc_id", "text_key"]
    rows = staged(_grouped(docs, percent).where("doc_id IS NOT NULL").groupBy(*place).agg(
        F.count("*").alias("n"), F.bool_or((F.col("doc_id") != F.col("component_id")) | (F.col("text_key") != F.col("first_text"))).alias("is_copy")
    ).where("n > 1 OR is_copy"), "copies").withColumnRenamed("text_key", key)
    place, keyed = ["doc_id", key], docs.withColumn(key, F.xxhash64(F.col("text").cast("string")))
    others = keyed.join(broadcast_if_bounded(rows.select(*place)), place, "left_anti")
    repeated = keyed.join(broadcast_if_bounded(rows.where("NOT coalesce(is_copy, false)").select(*place)), place, "left_semi")
    return others.unionByName(repeated.dropDuplicates(place)).select(docs.columns)
