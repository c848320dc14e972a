"""Token counts: byte-pair merging on ragged numpy arrays, many words at a time.

The words that a batch of texts brings anew lie end to end in one array of symbols. In each
step every word merges its own lowest-ranked pair, all of them at once, until no pair is
left; what remains are its tokens. Counts of words already met are looked up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tokens import vocabulary

VOCABULARY = "word_bpe_49k.json"
LIMIT = 2048
# White space that the vocabulary's pattern never crosses. Texts are cut at blanks and line breaks first.
RARE_SPACE = re.compile(r"[\t\x0b\x0c\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
NO_MERGE = np.iinfo(np.int32).max
#: Characters of text that are split at a time, and characters of words whose counts are remembered.
TEXT_CHARS, KNOWN_CHARS = 1 << 20, 1 << 25


class PairMerger:
    """The merge table of a byte-level vocabulary whose words end in a suffix of their own."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, made = (np.array([ids[t] for t in column], np.int64)
                             for column in (*zip(*pairs), [a + b for a, b in pairs]))
        self.size = max(ids.values()) + 1
        keys = left * self.size + right
        order = np.argsort(keys)
        self.keys, self.rank, self.made = keys[order], order.astype(np.int32), made
        self.first = {c: i for c, i in ids.items() if len(c) == 1}
        self.last = {c: ids[c + suffix] for c in self.first}
        # Equal pairs of a word may merge together if no merge brings forth one that should have come first.
        born = np.zeros(self.size, np.int64)
        born[made] = np.arange(len(made))
        rank = np.arange(len(made))
        self.ordered = len(set(made.tolist())) == len(made) and bool((born[left] <= rank).all() and (born[right] <= rank).all())

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; NO_MERGE if it never merges."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank[at], NO_MERGE)

    def count(self, words: list[str]) -> np.ndarray:
        """How many symbols remain of each word (not empty, spelled in the vocabulary's byte letters)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = np.fromiter(map(self.first.__getitem__, "".join(words)), np.int32, int(lengths.sum()))
        ends = np.cumsum(lengths) - 1
        symbols[ends] = [self.last[w[-1]] for w in words]
        owner = np.repeat(np.arange(len(words)), lengths)
        remaining = lengths.copy()
        # rank[i] belongs to symbols i and i + 1; the last symbol of a word has no pair.
        rank = np.append(self._ranks(symbols[:-1], symbols[1:]), NO_MERGE).astype(np.int32)
        rank[ends] = NO_MERGE
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(owner)))
            lowest = np.minimum.reduceat(rank, starts)
            remaining[owner[starts]] = sizes
            live = np.repeat(lowest != NO_MERGE, sizes)
            if not live.all():  # finished words leave
                lowest, sizes = lowest[lowest != NO_MERGE], sizes[lowest != NO_MERGE]
                symbols, owner, rank = symbols[live], owner[live], rank[live]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # Of overlapping pairs ("aaa") every second one merges, from the left.
            opens = np.append(True, np.diff(hits) != 1)
            place = np.arange(len(hits))
            hits = hits[(place - np.maximum.accumulate(np.where(opens, place, 0))) % 2 == 0]
            if not self.ordered:
                hits = hits[np.append(True, owner[hits[1:]] != owner[hits[:-1]])]
            symbols[hits] = self.made[rank[hits]]
            kept = np.ones(len(symbols), bool)
            kept[hits + 1] = False
            merged = (np.cumsum(kept) - 1)[hits]
            symbols, owner, rank = symbols[kept], owner[kept], rank[kept]
            changed = np.concatenate([merged, merged[merged > 0] - 1])
            inside = changed[changed + 1 < len(symbols)]
            inside = inside[owner[inside] == owner[inside + 1]]
            rank[changed] = NO_MERGE
            rank[inside] = self._ranks(symbols[inside], symbols[inside + 1])
        return remaining


class TokenCounter:
    """Counts the tokens of texts as the tokenizers library does with the same vocabulary.

    Special tokens that occur in a text count as one each; none are added.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merger = PairMerger(tokenizer_json)
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.known: dict[str, int] = {"": 0}
        self.chars = 0

    def _learn(self, words: list[str]) -> None:
        """Remember the counts of words that hold neither blanks nor line breaks."""
        parts, owner = [], []
        for i, word in enumerate(words):
            for part in RARE_SPACE.split(word):
                if part:
                    parts.append(part)
                    owner.append(i)
        counts = np.zeros(len(words), np.int64)
        if parts:
            whole = self.tokenizer.normalizer.normalize_str(" ".join(parts))
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(whole)
            blanks = np.flatnonzero(np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), "<u4") == 32)
            # Each piece belongs to the part that its first character lies in.
            of = np.searchsorted(blanks, np.fromiter((at[0] for _, at in pieces), np.int64, len(pieces)))
            texts = [p for p, _ in pieces]
            if distinct := list(set(texts)):
                sizes = dict(zip(distinct, self.merger.count(distinct).tolist()))
                np.add.at(counts, np.asarray(owner)[of], np.fromiter(map(sizes.__getitem__, texts), np.int64, len(texts)))
        self.known.update(zip(words, counts.tolist()))
        self.chars += sum(map(len, words))

    def _parts(self, texts: list[str | None]) -> Iterator[tuple[int, str, int]]:
        """(row, text, special tokens) of every text; long ones are cut at blanks."""
        for row, text in enumerate(texts):
            text, found = text or "", 0
            if self.special and self.special.search(text):
                text, found = self.special.subn("\n", text)  # what stands on either side is split apart, too
            start = 0
            while len(text) - start > TEXT_CHARS and (stop := text.find(" ", start + TEXT_CHARS)) >= 0:
                yield row, text[start:stop], 0
                start = stop
            yield row, text[start:] if start else text, found

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text (null: none)."""
        totals = np.zeros(len(texts), np.int64)
        batch, chars = [], 0

        def finish() -> None:
            words = [(row, part.replace("\n", " ").split(" "), special) for row, part, special in batch]
            met = set().union(*(w for _, w, _ in words))
            if self.chars > KNOWN_CHARS:
                self.known, self.chars = {"": 0}, 0
            self._learn(list(met.difference(self.known)))
            for row, own, special in words:
                totals[row] += special + sum(map(self.known.__getitem__, own))

        for part in self._parts(texts):
            batch.append(part)
            chars += len(part[1])
            if chars >= TEXT_CHARS:
                finish()
                batch, chars = [], 0
        finish()
        return totals


def token_counts(docs: DataFrame, tokenizer_json: str | None = None, limit: int = LIMIT) -> DataFrame:
    """Length of every document in bytes and in tokens: one row per input row.

    Columns: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens). Needs
    doc_id and text; a null text counts as an empty one, repeated rows give repeated results.
    ``tokenizer_json`` is the text of the tokenizer file, by default the one named VOCABULARY.
    """
    tokenizer_json = tokenizer_json or vocabulary(name=VOCABULARY)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(tokenizer_json)
        for texts in batches:
            yield pd.Series(counter.count(texts.tolist()))

    return (docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), tokens("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
