"""Vectorised hashing of words and shingles, shared by the operators that compare texts.

A word is a maximal run of characters other than space and the ASCII controls 9 to 13; A-Z count as a-z.
Equal word sequences get equal hashes; different ones differ but for 64-bit hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_CODES = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_CASED_CODES = mix(_BYTES.astype(np.uint64) + np.uint64(1))
_IS_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_POWERS = {base: _powers(base, BLOCK_BYTES) for base in (_BASE, _INVERSE)}


def _power_table(base: int, n: int) -> np.ndarray:
    return _POWERS[base] if n <= BLOCK_BYTES else _powers(base, n)


def _block_word_hashes(data: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of one block of bytes."""
    inside = np.concatenate(([False], ~_IS_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data))[starts]
    return starts, mix(hashes + (ends - starts).astype(np.uint64))


def hashed_words(data: np.ndarray, cased: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of ``data``, the bytes of UTF-8 text. With ``cased``, A-Z differ from a-z.

    Works in blocks, which bound the memory.
    """
    codes = _CASED_CODES if cased else _CODES
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data):
            gaps = np.flatnonzero(_IS_SPACE[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
                break
            end = min(end + BLOCK_BYTES, len(data))
        s, h = _block_word_hashes(data[at:end], codes)
        starts.append(s + at)
        hashes.append(h)
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def joined_bytes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each followed by a line end, and where each text's part ends."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    return data, np.cumsum([len(e) + 1 for e in encoded], dtype=np.int64)


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and how many each text has."""
    data, bounds = joined_bytes(texts)
    starts, hashes = hashed_words(data)
    return hashes, np.diff(np.searchsorted(starts, bounds), prepend=0)


def _combine(words: Sequence[np.ndarray]) -> np.ndarray:
    total = np.full(len(words[0]), len(words), np.uint64)
    for w in words:
        total = (total + w) * np.uint64(_BASE)
        total ^= total >> np.uint64(29)
    return mix(total)


def shingle_sets(texts: Sequence[str | None], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its word shingles.

    A text with fewer words than a shingle has its whole word sequence as one; one without words has none.
    """
    hashes, counts = word_hashes(texts)
    shingles = _combine([hashes[i : len(hashes) - size + 1 + i] for i in range(size)]) if len(hashes) >= size else hashes[:0]
    out, at = [], 0
    for n in counts.tolist():
        if n >= size:
            own = np.sort(shingles[at : at + n - size + 1])
            out.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif n:
            out.append(_combine([hashes[at + i : at + i + 1] for i in range(n)]))
        else:
            out.append(hashes[:0])
        at += n
    return out


def slices(texts: Sequence[str | None], chars: int = 1 << 20) -> Iterator[slice]:
    """Cuts a batch into runs of about so many characters each, at least one text in each."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= chars:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
