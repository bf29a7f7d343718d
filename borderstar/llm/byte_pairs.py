"""Byte-pair encoding and decoding of whole texts, with long unsplit stretches encoded as a tree.

The tokenizer splits texts at white space, letters, digits and punctuation, and encodes each piece by itself. A
piece can be as long as the text (a sequence, a line of dashes). Such a piece is cut in halves again and again down
to leaves, which are encoded in parallel. Neighbours are then joined: a window of tokens around the join is encoded
anew and grows until its first and last tokens are those that stood there before. Because a row of tokens is the
encoding of its text exactly if every two neighbours are, the joined row then is the encoding of both halves.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from borderstar.llm.staging import frame, whole_numbers
from borderstar.llm.tokens import byte_alphabet, load_tokenizer, token_bytes
from borderstar.llm.words import slices

LEAF = 1024
WINDOW = 8
THREADS = 2
#: Pieces of more characters than this are encoded as a tree.
LONG = 4096

#: How byte-level tokenizers of this kind split a text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PIECES = regex.compile(SPLIT.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
_MAYBE_LONG = re.compile(rf"\S{{{LONG}}}|\s{{{LONG}}}")


class TreeEncoder:
    """Encodes text that the tokenizer doesn't split, by halves."""

    def __init__(self, tokenizer: Tokenizer, leaf: int = LEAF, window: int = WINDOW):
        self.model, self.leaf, self.window = tokenizer.model, leaf, window
        self.table = str.maketrans(dict(enumerate(byte_alphabet())))

    def _tokens(self, written: str) -> list[tuple[int, str]]:
        return [(t.id, t.value) for t in self.model.tokenize(written)]

    def join(self, left: list[tuple[int, str]], right: list[tuple[int, str]]) -> list[tuple[int, str]]:
        """The encoding of the text of ``left`` and ``right`` together."""
        size = self.window
        while True:
            a, b = left[-size:], right[:size]
            middle = self._tokens("".join(value for _, value in a + b))
            if (size >= len(left) or middle[0] == a[0]) and (size >= len(right) or middle[-1] == b[-1]):
                return left[:-size] + middle + right[size:]
            size *= 2

    def __call__(self, text: str) -> list[int]:
        written = text.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.table)
        with ThreadPoolExecutor(THREADS) as pool:
            rows = list(pool.map(self._tokens, [written[i : i + self.leaf] for i in range(0, len(written), self.leaf)]))
            while len(rows) > 1:
                joined = list(pool.map(self.join, rows[::2], rows[1::2]))
                rows = joined + rows[2 * len(joined) :]
        return [i for i, _ in rows[0]] if rows else []


class ByteLevelCodec:
    """Encodes texts to 32-bit ids and back, as the tokenizer file at ``path`` does."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        plain = token_bytes(tokenizer)
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.ranks = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks={b: i for i, b in plain.items()}, special_tokens=self.special)
        self.encode_unsplit = TreeEncoder(tokenizer)
        self.bytes_of = plain | {i: s.encode() for s, i in self.special.items()}

    def encode(self, text: str) -> np.ndarray:
        if not _MAYBE_LONG.search(text):
            return self.ranks.encode_to_numpy(text, allowed_special="all")
        parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text) if self.special else [text]
        ids = []
        for i, part in enumerate(parts):
            if i % 2:
                ids.append([self.special[part]])
                continue
            for piece in _PIECES.findall(part):
                ids.append(self.encode_unsplit(piece) if len(piece) > LONG else self.ranks.encode_ordinary(piece))
        return np.array([i for piece in ids for i in piece], np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.cache
def byte_level_codec(path: str) -> ByteLevelCodec:
    """One codec for each worker, which serves all its tasks."""
    return ByteLevelCodec(path)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encodes every whole text of ``docs(doc_id, text, ...)`` and decodes the ids again.

    Returns ``doc_id, n_tokens``, ``ids`` (packed little-endian unsigned 32-bit integers) and ``decoded``. A null text
    counts as empty and has no tokens. ``tokenizer_file`` must be readable under the same path on every executor.
    """

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = byte_level_codec(tokenizer_file)
        for batch in batches:
            for part in slices(batch["text"].tolist()):
                own = batch.iloc[part]
                ids = [codec.encode(t or "") for t in own["text"]]
                rows = [(d, len(i), i.astype("<u4").tobytes(), codec.decode(i)) for d, i in zip(whole_numbers(own["doc_id"]), ids)]
                yield frame(rows, schema)

    schema = "doc_id long, n_tokens long, ids binary, decoded string"
    typed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return typed.mapInPandas(convert, schema)
