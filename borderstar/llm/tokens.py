"""Fast token ids of whole texts by public tokenizer files.

Both encoders hand a text to a merge routine that works on byte ranks; the ranks are read from the tokenizer file.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Sequence

import numpy as np
import tiktoken
from tokenizers import Tokenizer

WORD_END = "</w>"


def byte_alphabet() -> list[str]:
    """The character by which byte-level vocabularies write each byte: printable ones themselves, others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in the file at ``path``, without the truncation and padding that the file may set."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_bytes(tokenizer: Tokenizer, word_end: bytes = b"") -> dict[int, bytes]:
    """The bytes that each ordinary token stands for; ``word_end`` stands for the mark at the end of words."""
    byte_of = {c: b for b, c in enumerate(byte_alphabet())}
    special = tokenizer.get_added_tokens_decoder()
    out = {}
    for token, i in tokenizer.get_vocab().items():
        if i not in special:
            core = token.removesuffix(WORD_END) if word_end else token
            out[i] = bytes(byte_of[c] for c in core) + (word_end if core != token else b"")
    return out


#: Up to U+017F, without white space but for the space, letters that have no simple lower case, digits other than 0-9, and
#: apostrophes, which begin contractions. A word of other characters, or one that may hold a special token, is odd.
_PLAIN = r" -&(-~\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-įĲ-ňŊ-ž"
_ODD = re.compile(rf"[^{_PLAIN}]|<\|")
#: Runs of punctuation, and single digits, are tokenized apart from the letters next to them.
_APART = re.compile(r"[!-/:-@\[-`{-~\xa1-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf\xd7\xf7]+|[0-9]")


#: Words that a worker keeps at most with their ids; beyond that it starts afresh.
KEPT_WORDS = 250_000


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer that drops white space and whose tokens mark the ends of words.

    New words are encoded together. A space after each plays the part of the mark: it joins the last character
    first, as the marked characters come before all merges in the vocabulary. A line end separates the words. Those
    with unusual characters go through the tokenizer itself.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        ranks = {b: i for i, b in sorted(token_bytes(self.tokenizer, b" ").items(), reverse=True)}
        self.ranks = tiktoken.Encoding("words", pat_str=r"[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.line_end = ranks[b"\n "]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text as packed integers of ``dtype``."""
        words = [t.replace("\n", " ").split(" ") for t in texts]
        new = set().union(*words).difference(self.known)
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known.clear()
            new = set().union(*words)
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def _learn(self, words: set[str]) -> None:
        odd = [w for w in words if _ODD.search(w)]
        for w in odd:
            self.known[w] = np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, self.dtype).tobytes()
        plain = list(words.difference(odd))
        spaced = _APART.sub(r" \g<0> ", "\n".join([*plain, ""]).lower()).replace("\n", " \n ")
        ids = self.ranks.encode_to_numpy(" ".join([*filter(None, spaced.split(" ")), ""]), disallowed_special=())
        ends = np.flatnonzero(ids == self.line_end)
        packed, width = ids.astype(self.dtype).tobytes(), self.dtype.itemsize
        starts = np.concatenate(([0], ends + 1)) * width
        self.known.update((w, packed[a:b]) for w, a, b in zip(plain, starts.tolist(), (ends * width).tolist()))


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker and file."""
    return WordEncoder(path)
