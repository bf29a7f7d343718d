"""Periodic runs of words: stretches in which the same few words come again and again.

A run is a stretch of words with a smallest period ``p`` (words ``p`` apart are equal) that is at least four periods
long and that no neighbouring word extends. Long runs are what is left of broken templates, stuck generators and
pasted menus; ``collapse`` keeps the first period of each.

The search is dyadic. At level k every completed block of ``2**k`` words has a catcher, which watches the words that
come ``2**k`` to ``2**(k+1) - 1`` places later for the same block: a square with a period of that size. Each word is
watched by one catcher a level, and the hashes of a level come from those of the level before, so a text of n words
takes about n log n steps, whatever it repeats. A run of four periods always has two catchers in a row that find it
at the same distance. Squares inside a run that is known already, such as those of its double period, merge into it;
the others are extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borderstar.llm.staging import frame, whole_numbers
from borderstar.llm.words import hashed_words, joined_bytes, mix, slices

#: A run has this many periods and this many words at least.
MIN_PERIODS = 4
MIN_WORDS = 6


def _agreeing(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words on from ``at``, forwards or backwards, equal those one period later."""
    found, size = 0, 64
    while True:
        if step > 0:
            here, there = words[at + found : at + found + size], words[at + found + period : at + found + period + size]
            here = here[: len(there)]
        else:
            low = max(at - found - size + 1, 0)
            here, there = words[low : at - found + 1][::-1], words[low + period : at - found + 1 + period][::-1]
        differ = np.flatnonzero(here != there)
        if len(differ):
            return found + int(differ[0])
        found += len(here)
        if len(here) < size:
            return found
        size *= 2


def _level_runs(words: np.ndarray, hashes: np.ndarray, block: int, known: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs with a period from ``block`` to twice that, apart from those in ``known``."""
    caught = hashes[block:] == np.repeat(hashes[::block], block)[: len(hashes) - block]
    second = np.flatnonzero(caught[:-block] & caught[block:]) + block
    if not len(second):
        return []
    first = (second // block - 1) * block
    if len(known):
        known = known[np.argsort(known[:, 0], kind="stable")]
        reach = np.concatenate(([0], np.maximum.accumulate(known[:, 0] + known[:, 1])))
        new = reach[np.searchsorted(known[:, 0], first, "right")] < second + 2 * block
        first, second = first[new], second[new]
    periods = second - first
    order = np.lexsort((first, periods))
    first, periods = first[order], periods[order]
    runs, i = [], 0
    while i < len(first):
        at, period = int(first[i]), int(periods[i])
        low = at - _agreeing(words, at, period, -1) + 1
        high = at + _agreeing(words, at, period, 1)
        if high - low >= (MIN_PERIODS - 1) * period:
            runs.append((low, high - low + period, period))
        same = i + int(np.searchsorted(periods[i:], period, "right"))
        i += int(np.searchsorted(first[i:same], high))
    return runs


def find_runs(words: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
    """The runs of several texts, whose word hashes follow one another in ``words``; ``lengths`` has their words.

    Returns rows of (text, start, length, period) with starts counted in the text, in ascending order.
    """
    lengths = np.asarray(lengths, np.int64)
    order = np.argsort(-lengths, kind="stable")
    begins = np.cumsum(lengths) - lengths
    # The longest texts come first, each with an end mark of its own, so that a level can leave out the short ones.
    parts = []
    for i in order.tolist():
        parts += [words[begins[i] : begins[i] + lengths[i]], mix(np.array([i + 1], np.uint64)) ^ np.uint64(0x5555555555555555)]
    joined = np.concatenate(parts) if parts else words
    ends = np.cumsum(lengths[order] + 1)
    runs, hashes, block = np.zeros((0, 3), np.int64), joined, 1
    while True:
        long_enough = int(np.count_nonzero(lengths >= MIN_PERIODS * block))
        if not long_enough:
            break
        hashes = hashes[: int(ends[long_enough - 1])]
        found = _level_runs(joined, hashes, block, runs)
        if found:
            runs = np.concatenate((runs, np.array(found, np.int64)))
        hashes = mix(hashes[:-block] * np.uint64(0x9E3779B97F4A7C15) + hashes[block:])
        block *= 2
    runs = runs[runs[:, 1] >= MIN_WORDS]
    place = np.searchsorted(ends, runs[:, 0], "right")
    rows = np.column_stack((order[place], runs[:, 0] - (ends - lengths[order] - 1)[place], runs[:, 1:]))
    return rows[np.lexsort(rows.T[::-1])]


def _analyse(texts: Sequence[str | None]) -> list[tuple[int, list[int], list[int], list[int], str]]:
    """For each text its number of words, the starts, lengths and periods of its runs, and its collapsed form."""
    data, bounds = joined_bytes(texts)
    starts, hashes = hashed_words(data, cased=True)
    ends = np.searchsorted(starts, bounds)
    counts = np.diff(ends, prepend=0)
    runs = find_runs(hashes, counts)
    change = np.zeros(len(starts) + 1, np.int32)
    begins = (ends - counts)[runs[:, 0]] + runs[:, 1]
    np.add.at(change, begins + runs[:, 3], 1)
    np.add.at(change, begins + runs[:, 2], -1)
    kept = np.cumsum(change[:-1]) == 0
    # Of each kept word stay its bytes and the white space right after it, as a blank.
    space = (data == 32) | ((data >= 9) & (data <= 13))
    before = np.concatenate(([True], space[:-1]))
    stays = ~(space & before)
    first = int(starts[0]) if len(starts) else len(data)
    stays[:first] = False
    stays[first:] &= np.repeat(kept, np.diff(starts, append=len(data)))
    written = np.where(space, np.uint8(32), data)
    per_text = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    out, low = [], 0
    for i, high in enumerate(bounds.tolist()):
        own = runs[per_text[i] : per_text[i + 1]]
        collapsed = written[low:high][stays[low:high]].tobytes()[:-1].decode("utf-8", "surrogatepass")
        out.append((int(counts[i]), own[:, 1].tolist(), own[:, 2].tolist(), own[:, 3].tolist(), collapsed))
        low = high
    return out


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text of ``docs(doc_id, text, ...)``, one row per row, repeated rows included.

    Words are parted by blanks and the ASCII controls 9 to 13, numbered from 0, and compare exactly. Returns ``doc_id``
    (null stays null), ``n_words``, ``runs``, an array of (start, length, period) in ascending order, and ``collapsed``:
    the words that are in no run or in the first period of all their runs, parted by single blanks. A null text, and
    one without words, has no runs and an empty collapsed text. Columns other than those two are ignored.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = whole_numbers(batch["doc_id"]), batch["text"].tolist()
            for part in slices(texts):
                yield frame([(i, *row) for i, row in zip(ids[part], _analyse(texts[part]))], schema)

    schema = "doc_id long, n_words long, start array<long>, length array<long>, period array<long>, collapsed string"
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(find, schema)
    return found.select("doc_id", "n_words", F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")


def strongest_run(runs) -> F.Column:
    """Of an array of runs the one with the most periods; of equal ones the first, then that with the shortest period."""

    def order(a, b):
        more, less = a["length"] * b["period"], b["length"] * a["period"]
        return (
            F.when(more != less, F.signum(less - more).cast("int"))
            .when(a["start"] != b["start"], F.signum(a["start"] - b["start"]).cast("int"))
            .otherwise(F.signum(a["period"] - b["period"]).cast("int"))
        )

    return F.get(F.array_sort(runs, order), F.lit(0))


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, its strongest one, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is a thousand times the run's length in periods, rounded down. A document without runs has nulls for
    the strongest one, and digests of what is empty or unchanged.
    """
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("top", strongest_run(F.col("runs")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
