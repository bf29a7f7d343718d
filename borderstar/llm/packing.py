"""Packs tokenized documents into training sequences, similar documents next to each other.

Each document's token counts, hashed to a vector and projected to three dimensions, give a point; its place on a
Hilbert curve through that space is the sort key. Spark range-sorts the documents along the curve, and every task
fills sequences with its stretch of the curve. Documents are cut where a sequence is full. What is left at the end of
a task is cut into sequences whose lengths are powers of two, so no sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borderstar.llm.staging import frame, partitions, release_memory, staged, whole_numbers
from borderstar.llm.tokens import word_encoder
from borderstar.llm.words import slices

LENGTH = 2048
END_ID = 1
BITS = 16
BUCKETS = 1024
#: Tokens that travel in one row; longer documents take several.
ROW_TOKENS = 8192
#: Documents whose texts a worker turns into Python strings together.
SLICE_ROWS = 500

_PROJECTION = np.random.default_rng(3).standard_normal((BUCKETS, 3))


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of integer points, one per row, with coordinates of ``bits`` bits.

    Undoes the curve's rotations from the highest bit down (Skilling's transform), then interleaves the bits.
    """
    x = [np.array(column, np.int64) for column in points.T]
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(flip, x[0] ^ (q - 1), x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & q, q - 1, 0)
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for column in x:
            key = key << 1 | ((column ^ turn) >> b & 1)
    return key


def curve_places(documents: list[np.ndarray]) -> np.ndarray:
    """The place on the curve of each document, given its token ids."""
    counts = np.stack([np.bincount(d % BUCKETS, minlength=BUCKETS) for d in documents]).astype(float)
    points = counts @ _PROJECTION / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    return hilbert_keys((((1 << BITS) - 1) / (1 + np.exp(-points))).astype(np.int64))


def tokenize(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of whole texts with the end id, in rows of bounded length, and each document's place on the curve."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            release_memory()
            for at in range(0, batch.num_rows, SLICE_ROWS):
                doc_ids, texts = (column.to_pylist() for column in batch.slice(at, SLICE_ROWS).columns)
                for part in slices(texts):
                    ids = [np.append(np.frombuffer(i, encoder.dtype), encoder.dtype.type(END_ID)) for i in encoder.encode([t or "" for t in texts[part]])]
                    rows = [
                        (doc_id, start, i[start : start + ROW_TOKENS].tobytes(), len(i), place, encoder.dtype.itemsize)
                        for doc_id, i, place in zip(doc_ids[part], ids, curve_places(ids).tolist())
                        for start in range(0, len(i), ROW_TOKENS)
                    ]
                    columns = (pa.array(values, field.type) for values, field in zip(zip(*rows), arrow_schema))
                    yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    types = (("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("place", pa.int64()), ("width", pa.int32()))
    arrow_schema = pa.schema(types)
    schema = "doc_id long, start long, ids binary, doc_tokens long, place long, width int"
    typed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return typed.mapInArrow(encode, schema)


class _Sequences:
    """Fills sequences with pieces of documents, numbering them from ``first``."""

    def __init__(self, first: int, length: int):
        self.number, self.length, self.filled, self.open, self.done = first, length, 0, [], []

    def add(self, doc_id: int, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        at = 0
        while at < len(ids):
            piece = ids[at : at + self.length - self.filled]
            self.open.append((doc_id, start + at, piece, doc_tokens, self.filled))
            at += len(piece)
            self.filled += len(piece)
            if self.filled == self.length:
                self._close()

    def _close(self) -> None:
        self.done += [(d, s, len(i), i.astype("<u4").tobytes(), n, self.number, o) for d, s, i, n, o in self.open]
        self.number, self.filled, self.open = self.number + 1, 0, []

    def finish(self) -> None:
        """Deals the pieces of the unfinished sequence out to shorter ones, largest power of two first."""
        rest, left = self.open, self.filled
        self.open, self.filled = [], 0
        whole = self.length
        self.length = 1 << max(left, 1).bit_length() - 1
        for doc_id, start, ids, doc_tokens, _ in rest:
            at = 0
            while at < len(ids):
                take = min(len(ids) - at, self.length - self.filled)
                self.add(doc_id, start + at, ids[at : at + take], doc_tokens)
                at, left = at + take, left - take
                if not self.filled and left:
                    self.length = 1 << left.bit_length() - 1
        self.length = whole

    def take(self) -> list[tuple]:
        done, self.done = self.done, []
        return done


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = LENGTH) -> DataFrame:
    """Packs all rows of ``docs(doc_id, text, ...)`` into sequences of ``length`` tokens or a smaller power of two.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (packed little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. A document's tokens end with the id 1; a null or empty text has only that. Equal
    texts have equal places on the curve and are then ordered by doc_id, so a large group of copies spreads over tasks.
    """
    tokenized = staged(tokenize(docs, tokenizer_file), "tokenized")
    order = ["place", "doc_id", "start"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release_memory()
        sequences = _Sequences(TaskContext.get().partitionId() << 33, length)
        for batch in batches:
            columns = [batch[c] for c in ("start", "ids", "doc_tokens", "width")]
            for doc_id, start, ids, doc_tokens, width in zip(whole_numbers(batch["doc_id"]), *columns):
                sequences.add(doc_id, start, np.frombuffer(ids, f"<u{width}"), doc_tokens)
                if len(sequences.done) >= 1000:
                    yield frame(sequences.take(), schema)
        sequences.finish()
        yield frame(sequences.take(), schema)

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return tokenized.repartitionByRange(partitions(docs.sparkSession), *order).sortWithinPartitions(*order).mapInPandas(pack, schema)
