"""Document quality by attention over passages (multiple-instance learning).

Labels exist for documents only, while what makes one bad may be a single passage. Every passage of a text is encoded
by its form: character classes, word lengths and repetition. A small network maps passages to vectors and learns from
the document labels how much attention each deserves; the weighted mean of the vectors gives the document's score.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borderstar.llm.labelled import labelled_sample, logistic
from borderstar.llm.staging import release_memory
from borderstar.llm.words import slices, word_hashes

PASSAGE_WORDS = 100
#: Texts of each class that the network is fitted on at most.
SAMPLE = 5000
HIDDEN = 24
ATTENTION = 16
EPOCHS = 40
#: Characters whose shares in a passage are features of their own, and groups of them.
_GROUPS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", ".", ",", "!?", "|", "\n", " \t", "#$%&*@^~=+_", "()[]{}<>/\\", ";:'\"-`")
_CLASS = np.full(256, len(_GROUPS))
for _i, _group in enumerate(_GROUPS):
    _CLASS[list(_group.encode())] = _i


def passage_features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of all texts in order, and how many passages each text has (at least one)."""
    rows, counts = [], []
    for text in texts:
        hashes, _ = word_hashes([text])
        data = np.frombuffer((text + " ").encode("utf-8", "replace"), np.uint8)
        ends = np.flatnonzero(np.isin(data, (9, 10, 11, 12, 13, 32)))
        ends = ends[np.diff(ends, prepend=-1) > 1]
        n = max(1, round(len(hashes) / PASSAGE_WORDS))
        cuts = np.linspace(0, len(hashes), n + 1).astype(int)
        places = np.concatenate(([0], ends + 1))[cuts]
        places[-1] = len(data)
        for a, b, start, end in zip(cuts[:-1], cuts[1:], places[:-1], places[1:]):
            rows.append(_passage(hashes[a:b], data[start:end]))
        counts.append(n)
    return np.array(rows), np.array(counts)


def _passage(words: np.ndarray, data: np.ndarray) -> np.ndarray:
    shares = np.bincount(_CLASS[data], minlength=len(_GROUPS) + 1) / max(len(data), 1)
    n = max(len(words), 1)
    _, repeats = np.unique(words, return_counts=True)
    pairs = words[1:] * np.uint64(3) + words[:-1]
    forms = [
        np.log1p(len(words)) / 5,
        len(data) / n / 10,
        len(repeats) / n,
        repeats.max(initial=0) / n,
        (words[1:] == words[:-1]).mean() if len(words) > 1 else 0.0,
        len(np.unique(pairs)) / max(len(pairs), 1),
    ]
    return np.concatenate((np.sqrt(shares), forms))


class AttentionNetwork:
    """Gated attention over the passages of a document, trained by gradient descent with momentum and scaling (Adam)."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int = 9):
        rng, d = np.random.default_rng(seed), len(mean)
        self.mean, self.scale = mean, scale
        self.w = {
            "encode": rng.normal(0, d**-0.5, (d + 1, HIDDEN)),
            "look": rng.normal(0, HIDDEN**-0.5, (HIDDEN, ATTENTION)),
            "gate": rng.normal(0, HIDDEN**-0.5, (HIDDEN, ATTENTION)),
            "weigh": rng.normal(0, ATTENTION**-0.5, ATTENTION),
            "score": np.zeros(HIDDEN + 1),
        }

    def _forward(self, x: np.ndarray, starts: np.ndarray, of: np.ndarray) -> tuple:
        w = self.w
        inputs = np.column_stack(((x - self.mean) / self.scale, np.ones(len(x))))
        code = np.tanh(inputs @ w["encode"])
        look, gate = np.tanh(code @ w["look"]), logistic(code @ w["gate"])
        weight = (look * gate) @ w["weigh"]
        weight = np.exp(weight - np.maximum.reduceat(weight, starts)[of])
        weight /= np.add.reduceat(weight, starts)[of]
        document = np.add.reduceat(code * weight[:, None], starts)
        return inputs, code, look, gate, weight, document, logistic(document @ w["score"][:-1] + w["score"][-1])

    def scores(self, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each document, given its passages' features in a row."""
        return self._forward(x, np.cumsum(counts) - counts, np.repeat(np.arange(len(counts)), counts))[-1]

    def _slopes(self, x: np.ndarray, counts: np.ndarray, y: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        w, of = self.w, np.repeat(np.arange(len(counts)), counts)
        starts = np.cumsum(counts) - counts
        inputs, code, look, gate, weight, document, p = self._forward(x, starts, of)
        error = importance * (p - y) / len(y)
        d_document = error[:, None] * w["score"][:-1]
        d_weight = (d_document[of] * code).sum(axis=1)
        d_weight = weight * (d_weight - np.add.reduceat(weight * d_weight, starts)[of])
        d_look = d_weight[:, None] * w["weigh"] * gate * (1 - look**2)
        d_gate = d_weight[:, None] * w["weigh"] * look * gate * (1 - gate)
        d_code = d_document[of] * weight[:, None] + d_look @ w["look"].T + d_gate @ w["gate"].T
        return {
            "encode": inputs.T @ (d_code * (1 - code**2)),
            "look": code.T @ d_look,
            "gate": code.T @ d_gate,
            "weigh": (look * gate).T @ d_weight,
            "score": np.append(document.T @ error, error.sum()),
        }

    def fit(self, x: np.ndarray, counts: np.ndarray, y: np.ndarray, importance: np.ndarray, rate: float = 0.01, batch: int = 128) -> None:
        rng, starts = np.random.default_rng(1), np.cumsum(counts) - counts
        drift, spread = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        step = 0
        for epoch in range(EPOCHS):
            order = rng.permutation(len(counts))
            for i in range(0, len(order), batch):
                own = order[i : i + batch]
                rows = np.concatenate([np.arange(starts[k], starts[k] + counts[k]) for k in own])
                step += 1
                for k, slope in self._slopes(x[rows], counts[own], y[own], importance[own]).items():
                    slope = slope + 1e-5 * self.w[k]
                    drift[k] = 0.9 * drift[k] + 0.1 * slope
                    spread[k] = 0.999 * spread[k] + 0.001 * slope**2
                    size = rate * (1 - epoch / EPOCHS) / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8)
                    self.w[k] = self.w[k] - size * drift[k] / (1 - 0.9**step)


def train_quality(sample: pd.DataFrame) -> AttentionNetwork:
    """Fits the network on whole texts: ``sample(text, label, weight)``. Without texts, every score is 0.5."""
    x, counts = passage_features([*sample["text"], ""])
    network = AttentionNetwork(x.mean(axis=0), x.std(axis=0) + 0.01)
    if len(sample):
        x, counts = x[:-1], counts[:-1]
        network.fit(x, counts, sample["label"].to_numpy(float), sample["weight"].to_numpy(float))
    return network


def quality_scorer(docs: DataFrame, labels: DataFrame, held_out: Column) -> Callable[[Column], Column]:
    """A function from a text column to its score, 0 to 1: the chance that the whole text is good.

    Learns from at most ``SAMPLE`` texts of each class of ``labels(doc_id, quality)`` outside the ``held_out`` documents. A
    null or empty text is one empty passage.
    """
    network = train_quality(labelled_sample(docs, labels, "quality", held_out, SAMPLE))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        release_memory()
        plain = [t or "" for t in texts]
        scores = [network.scores(*passage_features(plain[part])) for part in slices(plain)]
        return pd.Series(np.concatenate(scores) if scores else [], dtype=float)

    return score


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs(doc_id, text, ...)``: ``doc_id, held_out, score`` and ``predicted``, 1 from ``threshold`` on."""
    score = quality_scorer(docs, labels, held_out)
    scored = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), score(F.col("text").cast("string")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose score is at least ``threshold``, with all their columns."""
    return docs.where(quality_scorer(docs, labels, held_out)(F.col("text").cast("string")) >= threshold)
