"""Scores texts with a language model over three words: interpolated, modified Kneser-Ney smoothing.

Spark counts the triples of neighbouring words. Every task first sums up its own, then sends them to the task that owns the
middle word. That one sees all words before and after it, which is all that smoothing asks for, so nothing is sent twice.
Words that are as frequent as a whole task's share are the exception: their triples are spread by the first word, and a
further round sums up what the tasks know of them.

The owners write sorted arrays of hashes to the session's shared checkpoint folder, and workers map them into memory to
score texts, so a model may be larger than a worker's memory.

Words are compared by 64-bit hashes, and the neighbours of a word by 32 bits of theirs. A text's words are followed by one
end token and preceded by two others.
"""

from __future__ import annotations

import functools
import os
import urllib.parse
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borderstar.llm.staging import frame, partitions, runs, staged, whole_numbers
from borderstar.llm.words import mix, slices, word_hashes
from borderstar.sources.workspace import work_dir

OUTSIDE, START, END = mix(np.arange(1, 4, dtype=np.uint64))
#: Tokens that a task holds before it sums up and sends their triples.
HELD_TOKENS = 4_000_000

_HALF = np.uint64(32)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Summary(NamedTuple):
    """What smoothing needs to know about the whole corpus."""

    tokens: int
    words: int
    pairs: int
    triple_discounts: tuple[float, ...]
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    word_rest: float
    #: Each very frequent word's hash and its row of the table of words.
    frequent: tuple[tuple[int, ...], ...]


def tokens_of(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all tokens of all texts in a row: the two tokens before, the token; and how many tokens each text has."""
    hashes, counts = word_hashes(texts)
    tokens = np.insert(hashes, np.cumsum(counts), END)
    counts = counts + 1
    starts = np.cumsum(counts) - counts
    before = np.roll(tokens, 1)
    before[starts] = START
    earlier = np.roll(before, 1)
    earlier[starts] = OUTSIDE
    return earlier, before, tokens, counts


def _sides(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The upper halves of both neighbours' hashes in one number."""
    return (left >> _HALF << _HALF) | (right >> _HALF)


def _keys(middle: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """One hash for a word and its neighbours."""
    return mix(middle * _FACTOR + sides)


def _shards(middle: np.ndarray, keys: np.ndarray, frequent: np.ndarray, shards: int) -> np.ndarray:
    """Who owns a row: one shard for each word, but all shards, by ``keys``, for each frequent one."""
    return (np.where(np.isin(middle, frequent), keys, middle) % np.uint64(shards)).astype(np.min_scalar_type(shards))


def _by_shard(owners: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that owns rows, and the places of these rows in order."""
    order = np.argsort(owners, kind="stable")
    cuts = np.searchsorted(owners[order], np.arange(shards + 1))
    for shard in np.flatnonzero(np.diff(cuts)).tolist():
        yield shard, order[cuts[shard] : cuts[shard + 1]]


def _new(values: np.ndarray) -> np.ndarray:
    """Which of the values, of which there is at least one, differ from the one before."""
    return np.concatenate(([True], values[1:] != values[:-1]))


def _sums(middle: np.ndarray, sides: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words with their neighbours, in order, and the sum of each one's counts."""
    order = np.lexsort((sides, middle))
    middle, sides = middle[order], sides[order]
    first = np.flatnonzero(_new(middle) | _new(sides))
    return middle[first], sides[first], np.add.reduceat(counts[order], first)


def _packed(middle: np.ndarray, sides: np.ndarray, counts: np.ndarray) -> bytes:
    """Rows in order, in which each word, and each left neighbour of it, is written once."""
    left = (sides >> _HALF).astype("<u4")
    new_word = _new(middle)
    new_left = new_word | _new(left)
    small = counts < 255
    words, lefts, large = middle[new_word], left[new_left], counts[~small]
    header = np.array([len(middle), len(words), len(lefts), len(large)], "<i8")
    parts = (np.packbits(new_word), np.packbits(new_left), words, lefts, sides.astype("<u4"), np.where(small, counts, 255).astype("u1"), large.astype("<i8"))
    return b"".join([header.tobytes(), *(p.tobytes() for p in parts)])


def _unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n, n_words, n_lefts, n_large = np.frombuffer(data, "<i8", 4).tolist()
    at, out = 32, []
    for kind, size in (("u1", -(-n // 8)), ("u1", -(-n // 8)), ("<u8", n_words), ("<u4", n_lefts), ("<u4", n), ("u1", n), ("<i8", n_large)):
        out.append(np.frombuffer(data, kind, size, at))
        at += size * np.dtype(kind).itemsize
    new_word, new_left, words, lefts, right, counts, large = out
    middle, left = (v[np.cumsum(np.unpackbits(new, count=n), dtype=np.int64) - 1] for v, new in ((words, new_word), (lefts, new_left)))
    counts = counts.astype(np.int64)
    counts[counts == 255] = large
    return middle, left.astype(np.uint64) << _HALF | right, counts


def _write(path: str, keys: np.ndarray, columns: Sequence[np.ndarray], exact: bool = False) -> None:
    """Writes a table that ``_find`` can search, under its final name in one step, so that a repeated task does no harm.

    The first bits of the sorted keys say in which of the buckets, of 16 to 32 keys each, a key is; the next 32 bits are
    stored, or the whole key if ``exact``. Equal rows of values are stored once.
    """
    order = np.argsort(keys)
    keys = keys[order]
    mark = functools.reduce(lambda m, c: mix(m * _FACTOR + c.astype(np.uint64)), columns, np.zeros(len(keys), np.uint64))
    _, first, codes = np.unique(mark, return_index=True, return_inverse=True)
    bits = max(len(keys).bit_length() - 5, 1)
    buckets = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    stored = keys if exact else (keys >> np.uint64(32 - bits)).astype("<u4")
    values = np.column_stack([c[first] for c in columns]).astype("<i8")
    arrays = (values.ravel(), stored, np.append(buckets, len(keys)).astype("<u4"), codes[order].astype(np.min_scalar_type(len(first))))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    draft = f"{path}-{os.getpid()}-{os.urandom(4).hex()}"
    with open(draft, "wb") as file:
        np.array([(a.itemsize, len(a)) for a in arrays], "<i8").tofile(file)
        for a in arrays:
            a.tofile(file)
    os.replace(draft, path)


def _mapped(path: str) -> list[np.ndarray]:
    """The arrays of a table, mapped into memory."""
    data = np.memmap(path, np.uint8, "r")
    at, out = 64, []
    for size, n in data[:at].view("<i8").reshape(-1, 2).tolist():
        out.append(np.asarray(data[at : at + size * n]).view(f"<u{size}"))
        at += size * n
    return out


def _find(table: list[np.ndarray], keys: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` values of each key; zeros for those that the table doesn't have."""
    values, stored, buckets, codes = table
    bits = len(buckets).bit_length() - 1
    bucket = (keys >> np.uint64(64 - bits)).astype(np.int64)
    wanted = keys if stored.itemsize == 8 else (keys >> np.uint64(32 - bits)).astype("<u4")
    low, end = buckets[bucket].astype(np.int64), buckets[bucket + 1].astype(np.int64)
    high, last = end, len(stored) - 1
    while (unsure := low < high).any():
        middle = (low + high) >> 1
        less = stored[np.minimum(middle, last)] < wanted
        low, high = np.where(unsure & less, middle + 1, low), np.where(unsure & ~less, middle, high)
    at = np.minimum(low, last)
    found = (low < end) & (stored[at] == wanted)
    return values.view("<i8").reshape(-1, width)[codes[at]] * found[:, None]


def _kinds(counts: np.ndarray) -> list[np.ndarray]:
    """Which counts are 1, which are 2, and which are 3 or more."""
    return [k.astype(np.int64) for k in (counts == 1, counts == 2, counts >= 3)]


def _few(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4, and how many are 3 or more."""
    return [int((counts == i).sum()) for i in (1, 2, 3, 4)] + [int((counts >= 3).sum())]


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What is taken off counts of 1, 2 and 3 or more; half of the count where there are too few to tell."""
    share = n1 / (n1 + 2 * n2) if n1 else 0.5
    pairs = ((1, n1, n2), (2, n2, n3), (3, n3, n4))
    taken = [i - (i + 1) * share * more / n if n and more else i / 2 for i, n, more in pairs]
    return tuple(min(max(t, 0.05), i) for i, t in enumerate(taken, 1))


def _discount(counts: np.ndarray, by: Sequence[float]) -> np.ndarray:
    return np.array([0.0, *by])[np.minimum(counts, 3)]


def frequent_words(docs: DataFrame, shards: int) -> np.ndarray:
    """Hashes of all tokens that make up at least one in ``shards`` of all; at most twice as many as there are shards."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts, 1 << 23):
                _, before, _, _ = tokens_of(texts[part])
                words, counts = np.unique(before, return_counts=True)
                often = np.flatnonzero(counts * 2 * shards >= len(before))
                yield frame([(None, len(before)), *zip(words[often].view(np.int64).tolist(), counts[often].tolist())], "word long, n long")

    counted = docs.select(F.col("text").cast("string")).mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    rows = staged(counted, "frequent-words")
    total = rows.where("word IS NULL").agg(F.sum("n")).first()[0] or 0
    often = rows.where("word IS NOT NULL").where(F.col("n") * 2 * shards >= total).collect()
    return np.sort(np.array([r["word"] for r in often], np.int64).view(np.uint64))


def train(docs: DataFrame, folder: str) -> Summary:
    """Counts all of ``docs(text, ...)`` and writes the model's tables to ``folder``, which all executors can reach."""
    shards = partitions(docs.sparkSession)
    frequent = frequent_words(docs, shards)

    def rows_by_shard(middle: np.ndarray, sides: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, bytes]]:
        owners = _shards(middle, _keys(middle, sides >> _HALF), frequent, shards)
        for shard, own in _by_shard(owners, shards):
            yield shard, _packed(middle[own], sides[own], counts[own])

    def count_triples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def send() -> pd.DataFrame:
            middle, sides = (np.concatenate(c) for c in zip(*held))
            held.clear()
            return frame(list(rows_by_shard(*_sums(middle, sides, np.ones(len(middle), np.int64)))), "shard int, data binary")

        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                earlier, before, tokens, counts = tokens_of(texts[part])
                ends = np.cumsum(counts) - 1
                held.append((before, _sides(earlier, tokens)))
                held.append((tokens[ends], _sides(before[ends], np.zeros_like(ends, np.uint64))))
                size += len(tokens)
                if size >= HELD_TOKENS:
                    yield send()
                    size = 0
        if held:
            yield send()

    def gathered(own: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return _sums(*(np.concatenate(c) for c in zip(*map(_unpacked, own["data"]))))

    def own_triples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for own in runs(batches, ["shard"]):
            middle, sides, counts = gathered(own)
            shard = int(own["shard"].iloc[0])
            new_word = _new(middle)
            new_left = new_word | _new(sides >> _HALF)
            first = np.flatnonzero(new_word)
            words = middle[first]
            listed = words != START  # no token that is ever scored
            occurrences, preceded = (np.add.reduceat(c, first) * listed for c in (counts, new_left.astype(np.int64)))

            inside = middle != END  # nothing follows the end
            middle, sides, counts, new_left = (x[inside] for x in (middle, sides, counts, new_left))
            pairs, after, variety = middle, sides << _HALF, counts
            if len(middle):
                _write(f"{folder}/triples-{shard}", _keys(middle, sides), [counts])
                left = np.flatnonzero(new_left)
                _write(f"{folder}/contexts-{shard}", _keys(middle[left], sides[left] >> _HALF), [np.add.reduceat(c, left) for c in (counts, *_kinds(counts))])
                pairs, after, variety = _sums(middle, after, np.ones(len(middle), np.int64))

            spread = np.isin(pairs, frequent)
            if spread.any():
                yield frame([(s, data, None, None) for s, data in rows_by_shard(pairs[spread], after[spread], variety[spread])], schema)
            pairs, after, variety = pairs[~spread], after[~spread], variety[~spread]
            if len(pairs):
                _write(f"{folder}/pairs-{shard}", _keys(pairs, after >> _HALF), [variety])
            at = np.searchsorted(words, pairs)
            followed = [np.bincount(at, c, len(words)).astype(np.int64) for c in (variety, *_kinds(variety))]
            table = np.column_stack((occurrences, preceded, *followed))
            often = np.isin(words, frequent)
            if not often.all():
                _write(f"{folder}/words-{shard}", words[~often], list(table[~often].T), exact=True)
            rare = listed & ~often
            sums = [int(occurrences[rare].sum()), int(rare.sum()), int(preceded[rare].sum()), *_few(counts), *_few(variety), *_few(preceded[rare])]
            yield frame([(None, None, None, sums), *((None, None, w, t) for w, t in zip(words[often].view(np.int64).tolist(), table[often].tolist()))], schema)

    def own_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for own in runs(batches, ["shard"]):
            pairs, after, variety = gathered(own)
            _write(f"{folder}/frequent-pairs-{int(own['shard'].iloc[0])}", _keys(pairs, after >> _HALF), [variety])
            first = np.flatnonzero(_new(pairs))
            followed = np.column_stack([np.add.reduceat(c, first) for c in (variety, *_kinds(variety))])
            rows = [(w, [0, 0, *t]) for w, t in zip(pairs[first].view(np.int64).tolist(), followed.tolist())]
            yield frame([(None, [0] * 8 + _few(variety) + [0] * 5), *rows], "word long, sums array<bigint>")

    schema = "shard int, data binary, word long, sums array<bigint>"
    triples = docs.select(F.col("text").cast("string")).mapInPandas(count_triples, "shard int, data binary")
    owned = staged(triples.repartition(shards, "shard").sortWithinPartitions("shard").mapInPandas(own_triples, schema), "owned-triples")
    spread = owned.where("shard IS NOT NULL").select("shard", "data").repartition(shards, "shard").sortWithinPartitions("shard")
    sums = owned.where("shard IS NULL").select("word", "sums").unionByName(staged(spread.mapInPandas(own_pairs, "word long, sums array<bigint>"), "spread-pairs"))
    by_word: dict[int | None, list[int]] = {}
    for r in sums.select("word", F.posexplode("sums")).groupBy("word", "pos").agg(F.sum("col").alias("n")).orderBy("pos").collect():
        by_word.setdefault(r["word"], []).append(int(r["n"]))
    n = by_word.pop(None, [0] * 18)
    rows = np.array([r for w, r in by_word.items() if w != int(START.view(np.int64))], np.int64).reshape(-1, 6)
    tokens, words, pairs = n[0] + int(rows[:, 0].sum()), n[1] + len(rows), n[2] + int(rows[:, 1].sum())
    few = [a + b for a, b in zip(n[13:], _few(rows[:, 1]))]
    by_words = discounts(*few[:4])
    rest = by_words[0] * few[0] + by_words[1] * few[1] + by_words[2] * few[4]
    known = tuple((w % (1 << 64), *r) for w, r in sorted(by_word.items(), key=lambda row: row[0] % (1 << 64)))
    return Summary(tokens, words, pairs, discounts(*n[3:7]), discounts(*n[8:12]), by_words, rest / pairs if pairs else 1.0, known)


class Model:
    """The tables of a trained model, mapped into memory shard by shard."""

    def __init__(self, folder: str, shards: int, summary: Summary):
        self.folder, self.shards, self.summary = folder, shards, summary
        self.frequent = np.array([r[0] for r in summary.frequent], np.uint64)
        self.frequent_rows = np.array([r[1:] for r in summary.frequent], np.int64).reshape(-1, 6)
        self.tables: dict[str, list[np.ndarray] | None] = {}

    def _table(self, name: str) -> list[np.ndarray] | None:
        if name not in self.tables:
            path = f"{self.folder}/{name}"
            self.tables[name] = _mapped(path) if os.path.exists(path) else None
        return self.tables[name]

    def _look_up(self, kind: str, owners: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
        out = np.zeros((len(keys), width), np.int64)
        for shard, own in _by_shard(owners, self.shards):
            table = self._table(f"{kind}-{shard}")
            if table is not None:
                out[own] = _find(table, keys[own], width)
        return out

    def _words(self, words: np.ndarray) -> np.ndarray:
        """Of each word: occurrences, distinct words before it, and the total and kinds of the variety before its pairs."""
        out = self._look_up("words", _shards(words, words, words[:0], self.shards), words, 6)
        often = np.isin(words, self.frequent)
        out[often] = self.frequent_rows[np.searchsorted(self.frequent, words[often])]
        return out

    def score(self, texts: Sequence[str | None]) -> list[tuple[int, int, float, float]]:
        """For each text: tokens, known tokens, log10 of its base probability and of the model's."""
        earlier, before, tokens, counts = tokens_of(texts)
        s = self.summary
        words, at = np.unique(np.concatenate((before, tokens)), return_inverse=True)
        table = self._words(words)
        known, preceded = table[at[len(before) :], :2].T
        chance = (preceded - _discount(preceded, s.word_discounts)) / max(s.pairs, 1) + s.word_rest / (s.words + 1)

        keys = _keys(before, tokens >> _HALF)
        often = np.isin(before, self.frequent)
        variety = np.zeros(len(tokens), np.int64)
        for kind, own in (("pairs", ~often), ("frequent-pairs", often)):
            variety[own] = self._look_up(kind, _shards(before[own], keys[own], self.frequent, self.shards), keys[own], 1)[:, 0]
        chance = _interpolated(variety, table[at[: len(before)], 2:], s.pair_discounts, chance)

        keys = _keys(before, earlier >> _HALF)
        owners = _shards(before, keys, self.frequent, self.shards)
        seen = self._look_up("triples", owners, _keys(before, _sides(earlier, tokens)), 1)[:, 0]
        chance = _interpolated(seen, self._look_up("contexts", owners, keys, 4), s.triple_discounts, chance)

        starts = np.cumsum(counts) - counts
        base = np.log10((known + 1) / (s.tokens + s.words + 1))
        columns = (counts, *(np.add.reduceat(c, starts) for c in ((known > 0).astype(np.int64), base, np.log10(chance))))
        return list(zip(*(c.tolist() for c in columns)))


def _interpolated(seen: np.ndarray, context: np.ndarray, by: Sequence[float], shorter: np.ndarray) -> np.ndarray:
    """The chance of tokens ``seen`` so often after a context, whose total and kinds are given; ``shorter`` is that without its first word."""
    total, *kinds = context.T
    left = np.where(total > 0, sum(d * n for d, n in zip(by, kinds)) / np.maximum(total, 1), 1.0)
    return (seen - _discount(seen, by)) / np.maximum(total, 1) + left * shorter


@functools.lru_cache(2)
def mapped_model(folder: str, shards: int, summary: Summary) -> Model:
    """One mapped model for each worker."""
    return Model(folder, shards, summary)


def mounted(path: str) -> str:
    """The plain path of a folder that is mounted on all machines; others can't be mapped into memory."""
    parts = urllib.parse.urlparse(path)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"the language model needs a mounted folder in spark.checkpoint.dir, not {parts.scheme}://")
    return urllib.parse.unquote(parts.path)


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Trains on the rows of ``docs(doc_id, text, ...)`` that aren't ``held_out`` and scores all of them.

    Returns ``doc_id, held_out, n_tokens, n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` (log10
    of the probability with single words and one added to each count) and ``score`` (log10 of the model's). A null text
    counts as empty and has only the end token. Without training texts every token has the same probability.
    """
    typed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), held_out.alias("held_out"))
    folder = mounted(work_dir(docs.sparkSession, "language-model"))
    shards, summary = partitions(docs.sparkSession), train(typed.where("NOT held_out"), folder)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = mapped_model(folder, shards, summary)
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts, 1 << 21):
                own = batch.iloc[part]
                rows = zip(whole_numbers(own["doc_id"]), own["held_out"].tolist(), model.score(texts[part]))
                yield frame([(d, h, tokens, known, summary.tokens, base, own_score) for d, h, (tokens, known, base, own_score) in rows], schema)

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return typed.mapInPandas(score, schema)
