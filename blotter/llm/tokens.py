"""Tokenising whole texts inside Spark tasks with a byte-level BPE vocabulary."""

from __future__ import annotations

import os
import re
import sys
import types

import numpy as np

#: File of the default vocabulary inside the folder of tokenizer files.
VOCABULARY = "byte_bpe_50k.json"

# Byte-level BPE never merges across these pieces: a word with its leading blank, or white space
# before it. The control characters are white space to Python but not to the tokenizer.
PIECE = re.compile(r" ?\S+|\s+(?!\S)|\s")
UNSAFE = re.compile(r"[\x1c-\x1f]")
# Nearly all texts have only blanks and line breaks between words, and never three in a row or two at
# the end. They can be cut before each of these, which takes a fraction of the time.
CUT = "\0"
UNEVEN = re.compile(r"\s\s(?:\s|\Z)|[^\S \n]|\0")
# Whatever UNEVEN finds holds one of these. Looking for them is several times faster than the pattern.
HINTS = [*(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"), CUT, "  ", " \n", "\n ", "\n\n"]

# Between a letter or digit and these marks the tokenizer always cuts, so that a word has the same ids with and without them.
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The text of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


# Spark reuses a Python worker for many tasks, but sends this code anew with each. What should
# outlive a task is kept under a module name of its own.
_KEPT = f"{__name__}.kept"


def worker_encoder(tokenizer_json: str) -> Encoder:
    """The encoder of this Python worker, with the words it learned in earlier tasks."""
    kept = sys.modules.setdefault(_KEPT, types.ModuleType(_KEPT)).__dict__
    if kept.get("source") != tokenizer_json:
        kept.update(source=tokenizer_json, encoder=Encoder(tokenizer_json))
    return kept["encoder"]


class Encoder:
    """Encodes texts to token ids, remembering the ids of words it has met.

    The result equals the tokenizer's own for the whole text (special tokens are
    not added); most words recur, so few of them reach the tokenizer.
    """

    def __init__(self, tokenizer_json: str, remembered: int = 690_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Tokens that start with a blank or a line break, which are spelled Ġ and Ċ: a new piece begins there.
        self.opens = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token[0] in "ĠĊ"]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # words that were known before; those still in use move back
        self.remembered = remembered

    def _encode(self, text: str) -> np.ndarray:
        return np.asarray(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of pieces. Marks at the end are encoded apart: most words recur with others or none."""
        # Up to ɏ, letters and digits are the same in every version of Unicode.
        marked = {p: word for p in pieces if (word := p.rstrip(MARKS)) != p and word[-1:].isalnum() and word[-1] <= "ɏ"}
        marks = {p: p[len(word):] for p, word in marked.items()}
        new = self._new(pieces.difference(marked).union(marked.values(), marks.values()))
        # Words after white space are encoded in one go: far cheaper than one by one.
        together = [p for p in new if p[0] in " \n" and not p.isspace()]
        self.known.update([(p, self._encode(p).tobytes()) for p in new.difference(together)])
        ids = self._encode("".join(together))
        starts = (4 * np.flatnonzero(self.opens[ids])).tolist()
        raw = ids.tobytes()
        self.known.update(zip(together, [raw[a:b] for a, b in zip(starts, [*starts[1:], len(raw)])]))
        self.known.update([(p, self.known[word] + self.known[marks[p]]) for p, word in marked.items()])

    def _new(self, pieces: set[str]) -> set[str]:
        """Those of the pieces that have no ids yet. Words that were known before move back."""
        new = pieces.difference(self.known)
        self.known.update([(p, self.older[p]) for p in new if p in self.older])
        return new.difference(self.known)

    def encode(self, text: str | None) -> bytes:
        """Ids of a text (null: none) as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if any(s in text for s in self.special):
            return self._encode(text).tobytes()
        if any(map(text.__contains__, HINTS)) and UNEVEN.search(text):  # which also finds every unsafe character
            if UNSAFE.search(text):
                return self._encode(text).tobytes()
            pieces = PIECE.findall(text)
        else:
            pieces = text.replace(" ", f"{CUT} ").replace("\n", f"{CUT}\n").split(CUT)
            if not pieces[0]:  # the text starts with white space
                del pieces[0]
        if new := set(pieces).difference(self.known):
            if len(self.known) + len(new) > self.remembered:
                self.older, self.known = self.known, {}
                new = set(pieces)
            self._learn(self._new(new))
        return b"".join(map(self.known.__getitem__, pieces))
