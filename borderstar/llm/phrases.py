"""Collocations: phrases of a few words that keep together more often than their parts would.

The corpus is dealt into shards, which are scanned in turn, over and over (dynamic itemset counting). Words are counted
from the first shard on. A longer phrase becomes active as soon as both phrases that it extends, the one without its
last and the one without its first word, have reached the threshold, and is counted from the next shard on until it has
been counted once in every shard. So phrases of all lengths are counted side by side, and of the many that are rare
only few are counted at all.

Which phrases have reached the threshold is told to the workers as a bit filter of bounded size. A filter may take rare
phrases for frequent ones, which costs some counting but changes no count: a phrase passes the filters in the same way
whenever its shard is scanned, so each shard counts it once.

Phrases are told apart by 64-bit hashes of their language and words.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from borderstar.llm.staging import frame, staged
from borderstar.llm.words import hashed_words, joined_bytes, mix, slices
from borderstar.operators.joins import broadcast_if_bounded
from borderstar.sources.workspace import work_dir

NO_LANGUAGE = "und"
SHARDS = 3
#: Parts of the first shard that are searched for the words of frequent phrases one after another.
PORTIONS = ((0,), (1, 2), (3, 4, 5, 6, 7))
#: Bits of the largest filter. It stays selective up to about a hundred million frequent phrases.
MAX_FILTER_BITS = 1 << 28
#: Phrases that a task holds before it sums them up.
HELD_PHRASES = 4_000_000
#: Rows that it then hands on at a time.
SENT_ROWS = 250_000
#: Named phrases that a task remembers, so as to name each only once.
HELD_NAMES = 500_000
#: Rows of counts, two numbers each, that may be sent to all executors.
MAX_SENT_COUNTS = 1_000_000

_PLACES = (0, 18, 36)
_TO_PIECES = bytes.maketrans(b".,;:!?ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * 6 + b"abcdefghijklmnopqrstuvwxyz")


class Phrases(NamedTuple):
    """The phrases of some texts: ``keys[k - 1]`` and ``whole[k - 1]`` have, for each word, the key of the k words from there
    on and whether they lie in one piece of text."""

    data: np.ndarray
    starts: np.ndarray
    language: np.ndarray
    keys: list[np.ndarray]
    whole: list[np.ndarray]

    def text(self, at: int, words: int) -> str:
        end = int(self.starts[at + words]) if at + words < len(self.starts) else len(self.data)
        return b" ".join(self.data[self.starts[at] : end].tobytes().split()[:words]).decode("utf-8", "surrogatepass")


@functools.lru_cache(maxsize=4096)
def language_key(language: str) -> int:
    return int.from_bytes(hashlib.blake2b(language.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


def phrases_of(texts: Sequence[str | None], languages: Sequence[str], max_words: int) -> Phrases:
    data, bounds = joined_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(_TO_PIECES), np.uint8)
    starts, words = hashed_words(data, cased=True)
    counts = np.diff(np.searchsorted(starts, bounds), prepend=0)
    language = np.repeat(np.array([language_key(x) for x in languages], np.uint64), counts)
    piece = np.cumsum((data >= 10) & (data <= 13), dtype=np.int32)[starts]
    words = mix(words ^ language)
    keys, whole = [words], [np.ones(len(words), bool)]
    for k in range(1, max_words):
        keys.append(mix(keys[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + words[k:]) if len(words) > k else words[:0])
        whole.append(piece[: len(keys[-1])] == piece[k : k + len(keys[-1])])
    return Phrases(data, starts, language, keys, whole)


def passes(bits: np.ndarray | None, keys: np.ndarray) -> np.ndarray:
    """Which keys a filter lets through; no filter lets none through."""
    if bits is None:
        return np.zeros(len(keys), bool)
    size = np.uint64(len(bits) * 8 - 1)
    found = np.ones(len(keys), bool)
    for shift in _PLACES:
        place = (keys >> np.uint64(shift)) & size
        found &= (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)
    return found


def frequent_filter(frequent: DataFrame, bits: int) -> np.ndarray:
    """The filter that lets through all keys in ``frequent``; its size does not depend on their number."""
    place = F.explode(F.array(*[F.shiftrightunsigned("key", s).bitwiseAND(F.lit(bits - 1)) for s in _PLACES]))
    rows = (
        frequent.select(place.alias("place"))
        .groupBy(F.shiftright("place", 15).alias("part"))
        .agg(F.bitmap_construct_agg(F.col("place").bitwiseAND(F.lit(32767))).alias("bits"))
    )
    out = np.zeros(bits // 8, np.uint8)
    for part, found in rows.toLocalIterator():
        out[part * 4096 : part * 4096 + 4096] = np.frombuffer(found, np.uint8)
    return out


def _active(found: Phrases, k: int, frequent: np.ndarray | None) -> np.ndarray:
    """Which places have an active phrase of k + 1 words: both phrases of k words in it are frequent."""
    known = passes(frequent, found.keys[k - 1]) & found.whole[k - 1]
    return known[:-1] & known[1:] & found.whole[k]


def _count(docs: DataFrame, max_words: int, now: Broadcast, before: Broadcast | None) -> DataFrame:
    """Counts, by task, the phrases in a shard that are active by the filters ``now`` and weren't by those ``before``.

    ``before`` is None if the shard hasn't been scanned yet; then its words are counted too.
    """

    def sums(size: int, held: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        keys = np.concatenate(held)
        held.clear()
        keys.sort()
        first = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1])))
        for i in range(0, len(first), SENT_ROWS):
            own = first[i : i + SENT_ROWS + 1]
            n = np.diff(own) if len(own) > SENT_ROWS else np.diff(own, append=len(keys))
            yield pd.DataFrame({"size": np.int32(size), "key": keys[own[: len(n)]].view(np.int64), "n": n})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[list[np.ndarray]] = [[] for _ in range(max_words + 1)]
        rows = [0] * (max_words + 1)
        for batch in batches:
            texts, languages = batch["text"].tolist(), batch["lang"].tolist()
            for part in slices(texts):
                found = phrases_of(texts[part], languages[part], max_words)
                new = [] if before else [(0, found.language), (1, found.keys[0])]
                for k in range(1, max_words):
                    if now.value[k - 1] is not None and len(found.keys[k]):
                        active = _active(found, k, now.value[k - 1])
                        if before and before.value[k - 1] is not None:
                            active &= ~_active(found, k, before.value[k - 1])
                        new.append((k + 1, found.keys[k][active]))
                for size, keys in new:
                    held[size].append(keys)
                    rows[size] += len(keys)
                    if rows[size] >= HELD_PHRASES:
                        yield from sums(size, held[size])
                        rows[size] = 0
        for size, keys in enumerate(held):
            if rows[size]:
                yield from sums(size, keys)

    return docs.mapInPandas(count, "size int, key long, n long")


def count_phrases(texts: DataFrame, spark: SparkSession, shards: int, max_words: int, threshold: int, filter_bits: int) -> DataFrame:
    """Counts the phrases in ``texts(text, lang, shard)``: ``size, key, n`` of those that occur ``threshold`` times or more.

    Size 0 has the number of words of each language.
    """
    filters: list[np.ndarray | None] = [None] * max_words
    used: list[Broadcast | None] = [None] * shards
    folder, frequent = work_dir(spark, "phrase-scans"), []

    def counted() -> DataFrame:
        return spark.read.schema("key long, n long, scan int, size int").parquet(folder)

    for step in range(shards * max_words):
        shard = step % shards
        now = spark.sparkContext.broadcast(list(filters))
        found = _count(texts.where(F.col("shard") == shard).select("text", "lang"), max_words, now, used[shard])
        # Each task writes its keys in order, and this version of the format stores only how far they are apart.
        found.write.option("parquet.writer.version", "PARQUET_2_0").partitionBy("size").parquet(f"{folder}/scan={step}")
        used[shard] = now
        for size in range(1, max_words + 1):
            complete = step == size * shards - 1
            # Early counts activate longer phrases in the next shard; complete ones activate those that are left.
            if complete or (step == size - 1 and size < max_words):
                reached = counted().where(F.col("size") == size).groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= threshold)
                if complete:
                    reached = staged(reached, "frequent-phrases")
                    frequent.append(reached.select(F.lit(size).alias("size"), "key", "n"))
                if size < max_words:
                    filters[size - 1] = frequent_filter(reached, filter_bits)
    words = counted().where("size = 0").groupBy("key").agg(F.sum("n").alias("n"))
    return functools.reduce(DataFrame.union, frequent, words.select(F.lit(0).alias("size"), "key", "n"))


def _name(texts: DataFrame, wanted: Broadcast, max_words: int) -> DataFrame:
    """The words of the phrases that pass the filter ``wanted``, once for each task at least, and the keys of their parts."""

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: set[int] = set()
        for batch in batches:
            texts, languages = batch["text"].tolist(), batch["lang"].tolist()
            for part in slices(texts):
                found = phrases_of(texts[part], languages[part], max_words)
                names = {language_key(x): x for x in languages[part]}
                signed = [k.view(np.int64) for k in found.keys]
                rows = []
                for size in range(2, max_words + 1):
                    at = np.flatnonzero(found.whole[size - 1])
                    at = at[passes(wanted.value, found.keys[size - 1][at])]
                    own, first = np.unique(signed[size - 1][at], return_index=True)
                    for key, i in zip(own.tolist(), at[first].tolist()):
                        if key in known:
                            continue
                        known.add(key)
                        language = int(found.language[i])
                        firsts = [int(signed[k - 1][i]) for k in range(1, size)]
                        rests = [int(signed[size - k - 1][i + k]) for k in range(1, size)]
                        inside = [int(signed[k - 1][j]) for k in range(2, size) for j in range(i, i + size - k + 1)]
                        rows.append((key, names[language], language - (1 << 64) * (language >> 63), found.text(i, size), firsts, rests, inside))
                if rows:
                    yield frame(rows, schema)
                if len(known) > HELD_NAMES:
                    known.clear()

    schema = "key long, lang string, lang_key long, phrase string, firsts array<long>, rests array<long>, inside array<long>"
    return texts.select("text", "lang").mapInPandas(name, schema)


def name_phrases(texts: DataFrame, counts: DataFrame, spark: SparkSession, shards: int, max_words: int, filter_bits: int) -> DataFrame:
    """``counts(key, a)`` with the words of each phrase and the keys of its parts.

    ``firsts`` and ``rests`` have the two parts for each place where a phrase can be cut, ``inside`` its parts of two words
    or more. The corpus is searched in growing parts, each for the phrases that those before don't hold, so that few
    phrases are found by more than a few tasks.
    """
    named, left = [], counts
    parts = [(F.col("shard") == 0) & F.col("portion").isin(*portions) for portions in PORTIONS]
    for part in parts + [F.col("shard") == shard for shard in range(1, shards)]:
        wanted = spark.sparkContext.broadcast(frequent_filter(left, filter_bits))
        found = _name(texts.where(part), wanted, max_words).join(left, "key").dropDuplicates(["key"])
        named.append(staged(found, "named-phrases"))
        left = left.join(named[-1].select("key"), "key", "left_anti")
    return functools.reduce(DataFrame.union, named)


def cohesion(a: str, l: str, r: str) -> Column:
    """A million times a*a / (l*r), rounded down, without overflow for counts up to 10^15."""
    phrase, first, rest = (F.col(c).cast("decimal(16,0)") for c in (a, l, r))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (phrase * phrase), first * rest)


def collocations(
    docs: DataFrame, top: int = 2000, max_words: int = 3, min_count: int = 10, cover_percent: int = 50, shards: int = SHARDS
) -> DataFrame:
    """The ``top`` collocations of each language in ``docs(text, lang, ...)``.

    Texts are split at ``. , ; : ! ?`` and line ends into pieces, and these at blanks and tabs into words; A-Z count as a-z.
    A phrase of two to ``max_words`` words that occurs ``min_count`` times or more is scored by a million times a*a / (l*r), rounded
    down, where a counts the phrase and l and r the two parts of it, cut where that is lowest. A phrase that lies in a longer
    one with at least ``cover_percent`` of its occurrences is left out. Returns ``lang, rank, phrase, a, l, r, n, score``, where n
    counts all words of the language.

    A null language is ``und``, a null or empty text has no words, and repeated rows count each time. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "phrase-shards")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    row = F.monotonically_increasing_id()
    dealt = docs.select(
        text.alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
        (F.floor(row / shards) % (1 + PORTIONS[-1][-1])).cast("int").alias("portion"), (row % shards).cast("int").alias("shard"),
    )
    dealt.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    texts = spark.read.schema("text string, lang string, portion int, shard int").parquet(path)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # About a bit for each twelve bytes of text: frequent phrases then fill a few hundredths of the filter.
    bits = min(max(1 << math.ceil(math.log2(size / 12 + 1)), 1 << 15), MAX_FILTER_BITS)
    counts = staged(count_phrases(texts, spark, shards, max_words, min_count, bits), "phrase-counts")
    phrases = name_phrases(texts, counts.where("size > 1").select("key", F.col("n").alias("a")), spark, shards, max_words, bits)

    known = broadcast_if_bounded(counts.where("size > 0").select("key", "n"), max_rows=MAX_SENT_COUNTS)
    cuts = phrases.select("key", "a", F.posexplode(F.arrays_zip("firsts", "rests")).alias("cut", "part"))
    cuts = cuts.select("key", "a", "cut", F.col("part.firsts").alias("first"), F.col("part.rests").alias("rest"))
    cuts = cuts.join(known.select(F.col("key").alias("first"), F.col("n").alias("l")), "first")
    cuts = cuts.join(known.select(F.col("key").alias("rest"), F.col("n").alias("r")), "rest")
    lowest = cuts.groupBy("key").agg(F.min(F.struct(cohesion("a", "l", "r").alias("score"), "cut", "l", "r")).alias("lowest")).select("key", "lowest.*")

    covers = phrases.select(F.explode("inside").alias("key"), "a").groupBy("key").agg(F.max("a").alias("longer"))
    left = phrases.join(covers, "key", "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < cover_percent * F.col("a"))
    )
    languages = F.broadcast(counts.where("size = 0").select(F.col("key").alias("lang_key"), F.col("n")))
    scored = left.join(lowest, "key").join(languages, "lang_key").select("lang", "phrase", "a", "l", "r", "n", "score", "key")
    # First the best of each of many groups, so that no task ranks all phrases of a language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = Window.partitionBy("lang", F.pmod("key", F.lit(64))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(group)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
