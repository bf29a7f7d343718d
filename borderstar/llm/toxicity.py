"""Toxicity scores by compression distance.

Two zstandard dictionaries are trained on a bounded labelled sample. Both hold the words common in ordinary text; one
adds words typical of toxic texts, the other as many rare words of ordinary ones. A text is cut into windows of a few
words, and each is compressed with both. Ordinary windows come out equally long; toxic wording is shorter with the
toxic dictionary. A logistic calibration on other sampled texts turns the gains of a document's windows into a score.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borderstar.llm.labelled import labelled_sample, logistic
from borderstar.llm.staging import release_memory
from borderstar.llm.words import shingle_sets

WINDOW_WORDS = 12
COMMON_WORDS = 5000
#: Texts of each class that the classifier is fitted on at most.
SAMPLE = 5000
#: Bytes that a window must gain to count.
GAINS = (2, 3, 5)


class ToxicityModel(NamedTuple):
    toxic: bytes
    ordinary: bytes
    coefficients: tuple[float, ...]


def _windows(text: str) -> list[bytes]:
    words = text.lower().split()
    return [f" {' '.join(words[i : i + WINDOW_WORDS])} ".encode("utf-8", "replace") for i in range(0, len(words), WINDOW_WORDS)]


@functools.lru_cache(4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=16, chain_log=16, search_log=5, min_match=3, strategy=zstandard.STRATEGY_BTLAZY2,
        write_content_size=False, write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def gains(text: str, toxic: bytes, ordinary: bytes) -> np.ndarray:
    """For each window, how many bytes shorter it is with the toxic dictionary than with the ordinary one."""
    a, b = _compressor(ordinary).compress, _compressor(toxic).compress
    return np.array([len(a(w)) - len(b(w)) for w in _windows(text)] or [0])


def _features(gained: np.ndarray) -> list[float]:
    top = np.sort(gained)[::-1]
    counts = [(gained >= g).sum() for g in GAINS]
    return [1.0, top[0] / 4, top[:3].mean() / 4, gained.mean(), *(10 * c / len(gained) for c in counts), *np.log1p(counts)]


def _distinct(texts: list[str]) -> list[str]:
    """Texts without near copies of earlier ones, whose chance words would otherwise look typical of a class."""
    seen: set[int] = set()
    kept = []
    for text, shingles in zip(texts, shingle_sets(texts)):
        low = set(shingles[:8].tolist())
        if not low & seen:
            kept.append(text)
        seen |= low
    return kept


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """The contents of the toxic and the ordinary dictionary; the most telling words come last, where matches are cheap."""
    toxic, ordinary = _distinct(toxic), _distinct(ordinary)
    in_toxic, in_ordinary = (Counter(w for t in texts for w in set(t.lower().split())) for texts in (toxic, ordinary))
    n, m = max(len(toxic), 1), max(len(ordinary), 1)
    share = {w: c / n - 8 * (in_ordinary[w] + 1) / m for w, c in in_toxic.items() if c >= 6}
    typical = sorted((w for w, s in share.items() if s > 0), key=lambda w: (share[w], w))
    common = [w for w, _ in sorted(in_ordinary.items(), key=lambda x: (-x[1], x[0]))]
    rare = common[COMMON_WORDS : COMMON_WORDS + len(typical)]
    shared = " ".join(common[:COMMON_WORDS][::-1])
    return tuple(f" {shared} {' '.join(words)} ".encode("utf-8", "replace") for words in (typical, rare))


def _calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weighted logistic regression with a small ridge penalty, by Newton's method."""
    beta, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    for _ in range(steps):
        p = logistic(x @ beta)
        slope = x.T @ (weight * (y - p)) - ridge @ beta
        beta = beta + np.linalg.solve((x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + ridge, slope)
    return beta


def train_toxicity(sample: pd.DataFrame) -> ToxicityModel:
    """Fits dictionaries on two thirds of ``sample(text, label, weight)`` and the calibration on the rest."""
    held = np.arange(len(sample)) % 3 == 2
    texts = [sample["text"][~held & (sample["label"] == c)].tolist() for c in (1, 0)]
    toxic, ordinary = train_dictionaries(*texts)
    rest = sample[held]
    if rest.empty:
        return ToxicityModel(toxic, ordinary, tuple(np.zeros(len(_features(np.zeros(1))))))
    x = np.array([_features(gains(t, toxic, ordinary)) for t in rest["text"]])
    beta = _calibrate(x, rest["label"].to_numpy(float), rest["weight"].to_numpy(float))
    return ToxicityModel(toxic, ordinary, tuple(beta.tolist()))


def toxicity_scorer(docs: DataFrame, labels: DataFrame, held_out: Column) -> Callable[[Column], Column]:
    """A function from a text column to its score, 0 to 1: the chance that the whole text is toxic.

    Learns from at most ``SAMPLE`` texts of each class of ``labels(doc_id, toxic)`` outside the ``held_out`` documents. Null
    and empty texts are scored like a text without toxic wording. Without labels every score is 0.5.
    """
    model = train_toxicity(labelled_sample(docs, labels, "toxic", held_out, SAMPLE))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        release_memory()
        x = np.array([_features(gains(t or "", model.toxic, model.ordinary)) for t in texts])
        return pd.Series(logistic(x @ np.array(model.coefficients)) if len(x) else [], dtype=float)

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3) -> DataFrame:
    """One row per row of ``docs(doc_id, text, ...)``: ``doc_id, held_out, score`` and ``predicted``, 1 from ``threshold`` on."""
    score = toxicity_scorer(docs, labels, held_out)
    scored = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), score(F.col("text").cast("string")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose score is below ``threshold``, with all their columns."""
    return docs.where(toxicity_scorer(docs, labels, held_out)(F.col("text").cast("string")) < threshold)
