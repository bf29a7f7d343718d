"""Finds credentials in texts, also inside encoded and compressed passages.

A worklist holds layers of a text, at first the text itself. Each layer is searched for secrets, then unwrapped:
escapes of URLs, JSON and HTML give one layer, and every base64 run that holds text or compressed text another. New
layers join the worklist until none is new; a layer seen before is not opened again, so self-reproducing archives
end too. Each layer knows which characters of the original text its own characters came from.

Compressed passages are opened in pieces, so a small passage that inflates to a huge one needs no more memory. A long
base64 run inside them is decoded as a stream while it is read.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import hashlib
import html
import itertools
import lzma
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borderstar.llm.staging import frame, release_memory, whole_numbers
from borderstar.llm.words import slices

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")

#: However many backslashes stand before an escape, as in JSON within JSON, they belong to it.
_ESCAPE = re.compile(
    r"(?:%[0-9A-Fa-f]{2})++|(?<!\\)(?:(?:\\++u[0-9A-Fa-f]{4})++|(?:\\++x[0-9A-Fa-f]{2})++|\\++(?:U[0-9A-Fa-f]{8}|u\{[0-9A-Fa-f]{1,6}\}|[\"'/]))"
    r"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z][A-Za-z0-9]{1,31});"
)
_UNIT = re.compile(r"%..|\\+[^\\]+")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
#: Full lines of base64 and the shorter one after them. Lines may be quoted or indented, and their ends may be escaped.
_LINE_END = r"[ \t]*+(?:\r?\n|\r|(?:\\r)?\\n)[ \t>#*]*+(?!--)"
_WRAPPED = re.compile(
    r"(?:(?<=\\n)|(?<![A-Za-z0-9+/_-])(?!(?<=\\)[nr]))[A-Za-z0-9+/_-]{16,}+"
    rf"(?=\s|\\)(?:{_LINE_END}[A-Za-z0-9+/_-]{{16,}}+)*+(?:{_LINE_END}[A-Za-z0-9+/_-]++(?![ \t]*\w))?={{0,2}}"
)
_LINE = re.compile(rf"(?:{_LINE_END})?([A-Za-z0-9+/_-]+=*)")
_RUN_PART = re.compile(r"[A-Za-z0-9+/_\r\n-]*")
#: ASCII text in UTF-16 or UTF-32, which has zero bytes between the characters.
_WIDE = re.compile(r"(?:[\x01-\x7f]\x00{1,3}){4,}")
#: The shortest passage of bytes that aren't plain text in which a secret, or a further layer with one, has room.
_LEGIBLE = re.compile(r"[\t\n\r\x20-\x7e]{16}")
_UNPRINTABLE = re.compile(r"[\x00-\x08\x0e-\x1f\x7f\ufffd]")
PIECE = 1 << 20
OVERLAP = 4096


class Layer(NamedTuple):
    """A text and, for each of its characters, where in the original it starts and ends (null: it is the original).

    A ``closed`` layer is searched, but not unwrapped: what it holds is unwrapped elsewhere.
    """

    text: str
    starts: np.ndarray | None
    ends: np.ndarray | None
    closed: bool = False

    def span(self, start: int, end: int) -> tuple[int, int]:
        return (start, end) if self.starts is None else (int(self.starts[start]), int(self.ends[end - 1]))

    def part(self, text: str, starts: np.ndarray, ends: np.ndarray) -> Layer:
        """A layer unwrapped from this one; its positions are in this one's text."""
        return Layer(text, starts, ends) if self.starts is None else Layer(text, self.starts[starts], self.ends[ends - 1])


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, index in ``KINDS`` and end of each secret that stands openly in ``text``."""
    found = [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    lower = text.lower()
    if any(w in lower for w in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    return found


def _unescape(run: str) -> tuple[str, list[int]]:
    """What a run of escapes stands for, and how many characters of the run each character of that takes.

    Bytes that aren't UTF-8 and halves of surrogate pairs become lone surrogates. Escapes without a meaning give nothing.
    """
    if run[0] == "&":
        plain = html.unescape(run)
        return ("", []) if plain == run or not plain else (plain, [len(run) - len(plain) + 1] + [1] * (len(plain) - 1))
    mark = "%" if run[0] == "%" else run.lstrip("\\")[0]
    if mark in "\"'/":
        return mark, [len(run)]
    if mark == "U" or run[-1] == "}":
        code = int(run.lstrip("\\uU").strip("{}"), 16)
        return (chr(code), [len(run)]) if code < 0x110000 else ("", [])
    units = _UNIT.findall(run)
    if mark == "u":
        plain = b"".join(int(u[-4:], 16).to_bytes(2, "little") for u in units).decode("utf-16-le", "surrogatepass")
        taken = [1 + (c > "\uffff") for c in plain]
    else:
        plain = bytes(int(u[-2:], 16) for u in units).decode("utf-8", "surrogateescape")
        taken = [1 if c < "\x80" or "\udc80" <= c <= "\udcff" else len(c.encode()) for c in plain]
    widths = map(len, units)
    return plain, [sum(itertools.islice(widths, n)) for n in taken]


def _escaped_layer(layer: Layer) -> Iterator[Layer]:
    if not any(mark in layer.text for mark in "%\\&"):
        return
    texts, places, widths, at, length = [], [], [], 0, 0
    for m in _ESCAPE.finditer(layer.text):
        plain, taken = _unescape(m.group())
        if not plain:
            continue
        texts += [layer.text[at : m.start()], plain]
        length += m.start() - at + len(plain)
        places += range(length - len(plain), length)
        widths += taken
        at = m.end()
    if texts:
        text = "".join([*texts, layer.text[at:]])
        width = np.ones(len(text), int)
        width[places] = widths
        ends = np.cumsum(width)
        yield layer.part(text, ends - width, ends)


def _opener(head: bytes):
    if head[:2] == b"\x1f\x8b" or (len(head) > 1 and head[0] == 0x78 and (head[0] * 256 + head[1]) % 31 == 0):
        return zlib.decompressobj(47)
    if head[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    if head[:6] == b"\xfd7zXZ\x00":
        return lzma.LZMADecompressor()
    return None


def _legible(text: str) -> bool:
    return not _UNPRINTABLE.search(text) or _LEGIBLE.search(text) is not None


def _unfinished_run(text: str) -> int | None:
    """Where a base64 run starts that reaches the end of ``text`` and is too long for the overlap, if there is one."""
    start = len(text.rstrip("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-\r\n"))
    lines = text[start:].splitlines(keepends=True)
    for line, following in itertools.pairwise(lines):
        if len(line) > 16 and (len(line) == len(following) or following is lines[-1]):
            break
        start += len(line)
    return start if len(text) - start > OVERLAP else None


class Reader:
    """Reads a stream of bytes, however many times it is compressed, as pieces of text that overlap.

    Each piece comes with whether it is closed: a long base64 run is read by a further reader while it goes on. Bytes
    that aren't UTF-8 become replacement characters. ``above`` has the beginnings of the streams that this one came from.
    """

    def __init__(self, above: frozenset[bytes] = frozenset()):
        self.above, self.head, self.started, self.ended = above, b"", False, False
        self.opener = self.inner = self.run = None
        self.decode, self.tail, self.held = codecs.getincrementaldecoder("utf-8")("replace").decode, "", ""

    def feed(self, data: bytes, last: bool = False) -> Iterator[tuple[str, bool]]:
        if not self.started:
            data = self.head = self.head + data
            if len(data) < 6 and not last:
                return
            self.started, self.opener = True, _opener(data)
            self.ended = data[:OVERLAP] in self.above
            if self.opener is not None:
                self.inner = Reader(self.above | {data[:OVERLAP]})
            self.head = b""
        if self.ended:
            return
        yield from self._text(self.decode(data, last), last) if self.opener is None else self._inflated(data, last)

    def _inflated(self, data: bytes, last: bool) -> Iterator[tuple[str, bool]]:
        """What the inner reader makes of the data; ends where they turn out to be damaged."""
        try:
            while piece := self.opener.decompress(data, PIECE):
                yield from self.inner.feed(piece)
                data = getattr(self.opener, "unconsumed_tail", b"")
                if self.opener.eof:
                    break
        except (zlib.error, OSError, EOFError, lzma.LZMAError, ValueError):
            self.ended = True
        if self.ended or self.opener.eof or last:
            yield from self.inner.feed(b"", True)
        if not self.ended and self.opener.eof:
            rest = self.opener.unused_data
            self.__init__(self.above)
            yield from self.feed(rest, last)

    def _text(self, text: str, last: bool) -> Iterator[tuple[str, bool]]:
        if self.run is not None:
            end = _RUN_PART.match(text).end()
            over = last or end < len(text)
            yield self.tail + text[:end], True
            yield from self._decoded(text[:end], over)
            self.tail = (self.tail + text[:end])[-OVERLAP:]
            if not over:
                return
            self.run, text = None, text[end:]
        text = _WIDE.sub(lambda m: m.group().replace("\0", ""), self.tail + text)
        start = None if last else _unfinished_run(text)
        self.tail = text[-OVERLAP:]
        yield text[:start], False
        if start is not None:
            yield text, True
            self.run, self.held = Reader(self.above), ""
            yield from self._decoded(text[start:], False)

    def _decoded(self, part: str, last: bool) -> Iterator[tuple[str, bool]]:
        """What the run's reader makes of its next characters, taken four at a time."""
        part = self.held + part.replace("\r", "").replace("\n", "")
        whole = len(part) if last else len(part) // 4 * 4
        self.held = part[whole:]
        yield from self.run.feed(_decode64(part[:whole]) or b"", last)


def _decode64(run: str) -> bytes | None:
    plain = run.rstrip("=").replace("-", "+").replace("_", "/")
    if len(plain) % 4 == 1:
        plain = plain[:-1]
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4))
    except (binascii.Error, ValueError):
        return None


def _base64_runs(text: str) -> Iterator[tuple[np.ndarray, str]]:
    """Runs of base64 in ``text`` with the place of each character; wrapped lines are joined.

    Lines also count by themselves where they may be values of their own: if they differ in length, or don't hold
    whole bytes, or if one starts compressed data.
    """
    joined = set()
    for m in _WRAPPED.finditer(text):
        lines = [line.span(1) for line in _LINE.finditer(text, m.start(), m.end())]
        if len(lines) < 2:
            continue
        widths = [end - start for start, end in lines]
        # a heading or the end of a sentence may stand before the first full line
        for first in (0, 1) if widths[0] != widths[1] and len(lines) > 2 else (0,):
            own = lines[first:]
            yield np.concatenate([np.arange(*line) for line in own]), "".join(text[a:b] for a, b in own)
        if len(set(widths[:-1])) == 1 and widths[0] % 4 == 0 and widths[-1] <= widths[0]:
            joined.add(lines[0][0])
            joined.update(a for a, b in lines[1:] if _opener(_decode64(text[a : min(b, a + 16)]) or b"") is None)
    for m in _BASE64.finditer(text):
        if m.start() in joined:
            continue
        yield np.arange(m.start(), m.end()), m.group()
        for part in re.finditer(r"[A-Za-z0-9+=]{16,}", m.group()):
            if part.group() != m.group():
                yield m.start() + np.arange(*part.span()), part.group()


def _legible_bytes(layer: Layer, data: bytes, places: np.ndarray) -> Iterator[Layer]:
    """A layer with the ASCII characters of decoded data that aren't plain text, all other bytes being replaced."""
    text = data.decode("ascii", "replace")
    at = np.arange(len(data))
    if wide := list(_WIDE.finditer(text)):
        kept = np.ones(len(data), bool)
        for m in wide:
            kept[m.start() : m.end()] = np.frombuffer(data, np.uint8)[m.start() : m.end()] != 0
        text, at = _WIDE.sub(lambda m: m.group().replace("\0", ""), text), at[kept]
    if _LEGIBLE.search(text):
        ends = np.minimum(at // 3 * 4 + at % 3 + 2, len(places))
        yield layer.part(text, places[at // 3 * 4 + at % 3], places[ends - 1] + 1)


def _base64_layers(layer: Layer) -> Iterator[Layer]:
    for places, run in _base64_runs(layer.text):
        data = _decode64(run)
        if not data:
            continue
        if _opener(data) is not None:
            for text, closed in Reader().feed(data, True):
                if text and _legible(text):
                    inner = layer.part(text, np.full(len(text), places[0]), np.full(len(text), places[-1] + 1))
                    yield inner._replace(closed=closed)
            continue
        try:
            text = data.decode()
        except UnicodeDecodeError:
            text = ""
        if not text or _UNPRINTABLE.search(text):
            yield from _legible_bytes(layer, data, places)
            continue
        width = np.array([len(c.encode()) for c in text]) if len(text) < len(data) else np.ones(len(text), int)
        last = np.cumsum(width) - 1
        first = last - width + 1
        ends = np.minimum(last // 3 * 4 + last % 3 + 2, len(run))
        yield layer.part(text, places[first // 3 * 4 + first % 3], places[ends - 1] + 1)


def scan(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]], int]:
    """Secrets that stand openly in ``text``, all secrets including unwrapped ones, and the number of layers opened."""
    root = Layer(text, None, None)
    openly = sorted(find_secrets(text))
    found, work, seen, opened = set(openly), [_escaped_layer(root), _base64_layers(root)], {hashlib.blake2b(text.encode("utf-8", "surrogatepass")).digest()}, 0
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        where = layer.span(0, len(layer.text)) if layer.text else (0, 0)
        key = hashlib.blake2b(f"{where} {layer.closed} {layer.text}".encode("utf-8", "surrogatepass")).digest()
        if key in seen:
            continue
        seen.add(key)
        opened += 1
        for start, kind, end in find_secrets(layer.text):
            start, end = layer.span(start, end)
            found.add((start, kind, end))
        if not layer.closed:
            work += [_escaped_layer(layer), _base64_layers(layer)]
    return openly, sorted(found), opened


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def masked(text: str, spans: list[tuple[int, int, int]], mask: str = "[secret]") -> str:
    """``text`` with ``mask`` in place of each stretch that the spans cover."""
    out, at, covered = [], 0, 0
    for start, _, end in spans:
        if start >= covered:
            out += [text[at:start], mask]
        covered = max(covered, end)
        at = covered
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text, ...)`` with the secrets found in its whole text.

    ``n_assign, n_access, n_hex`` count the secrets that stand openly and ``base_sha256`` is a digest of their
    spans. ``spans`` lists all secrets as ``kind:start:end`` in code points, those inside encoded passages with the
    place of their encoded form. ``layers`` counts the unwrapped layers; ``clean_text`` has every span masked. A
    null text counts as empty, but its ``clean_text`` stays null.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"].tolist()):
                rows = []
                own = batch.iloc[part]
                for doc_id, text in zip(whole_numbers(own["doc_id"]), own["text"]):
                    openly, spans, opened = scan(text or "")
                    counts = [sum(kind == k for _, kind, _ in openly) for k in range(len(KINDS))]
                    digest = hashlib.sha256(_joined(openly).encode()).hexdigest()
                    rows.append((doc_id, *counts, digest, _joined(spans), opened, None if text is None else masked(text, spans)))
                yield frame(rows, schema)

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, layers long, clean_text string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(search, schema)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` masked, also encoded ones, and ``n_chars``, if there, brought up to date."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        release_memory()
        return pd.Series([None if t is None else masked(t, scan(t)[1]) for t in texts], dtype=object)

    clean = docs.withColumn("text", mask(F.col("text").cast("string")))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean
