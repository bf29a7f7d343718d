"""Bounded labelled samples for fitting classifiers, and the folds that keep documents out of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Longer texts aren't sampled, so that the sample stays bounded in bytes too.
LONGEST = 50_000


def in_fold(folds: int, fold: int) -> Column:
    """True for documents whose id, written as text, has a CRC-32 that leaves the remainder ``fold``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, per_class: int) -> pd.DataFrame:
    """At most ``per_class`` labelled texts of each class, in a fixed random order: ``text, label, weight``.

    Each doc_id gives one text, however often it is repeated, and none if that has more than ``LONGEST`` characters.
    The weights give the classes the shares that they have among all labels outside the held-out fold. Only the
    sampled ids, never more than twice ``per_class``, are broadcast to find the texts.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
    known = known.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out)
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = [F.xxhash64("doc_id"), "doc_id"]
    picked = [known.where(F.col("label") == c).dropDuplicates(["doc_id"]).orderBy(*order).limit(per_class) for c in (0, 1)]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sampled = texts.where(F.length("text") <= LONGEST).join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    rows = sampled.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label")).toPandas()
    rows = rows.iloc[np.argsort([hash((i * 2654435761) % (1 << 32)) for i in rows["doc_id"]], kind="stable")].reset_index(drop=True)
    counts = rows["label"].value_counts()
    rows["weight"] = [totals[c] / counts[c] for c in rows["label"]]
    rows["weight"] /= max(rows["weight"].mean(), 1e-9) if len(rows) else 1
    return rows[["text", "label", "weight"]]


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
