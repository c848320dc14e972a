"""Token counts against the tokenizers library. All texts are made up for the tests."""

from __future__ import annotations

import functools
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blotter.llm import token_counts
from blotter.llm.common import read_table
from blotter.llm.tokens import vocabulary

ODD = [None, "", " ", "\r\n\t", "aaaa aaaaaaa", "It's we'll I'd<|endoftext|>x <|startoftext|>", "a\x1cb\x85c\xa0d​e᠎f", "é ́x 漢字 🙂",
       "ΑΣ İstanbul ǅ ﬁ ½²Ⅷ", "12345 !!!??", "a" * 5_000, "long words " * 3_000]


@functools.cache
def _library():
    return Tokenizer.from_str(vocabulary(name=token_counts.VOCABULARY))


@functools.cache
def _counter():
    return token_counts.TokenCounter(vocabulary(name=token_counts.VOCABULARY))


def _length(text):
    return len(_library().encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("abtherion Z9.,'s\n\t\r\x0b\x1c\x85\xa0 é́漢🙂<|"), max_size=40), max_size=5))
def test_counts_equal_the_library(texts):
    assert _counter().count(texts).tolist() == [_length(t) for t in texts]


def test_a_vocabulary_whose_merges_overtake_each_other_merges_one_pair_at_a_time():
    merger = token_counts.PairMerger(vocabulary(name=token_counts.VOCABULARY))
    words = ["banana", "aaaaaaa", "nananana", "x"]
    together = merger.count(words).tolist()
    assert merger.ordered
    merger.ordered = False
    assert merger.count(words).tolist() == together == [_length(w) for w in words]


def test_every_document_is_counted_whole(spark, data_root, monkeypatch):
    texts = ODD + [r.text for r in read_table(spark, os.path.join(data_root, "sf0.001"), "documents").collect()]
    docs = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = token_counts.token_counts(docs, limit=300)
    assert sorted(map(tuple, found.collect())) == sorted(
        (i // 2, len((t or "").encode()), _length(t), _length(t) > 300) for i, t in enumerate(texts))
    assert token_counts.token_counts(docs.limit(0)).count() == 0
    monkeypatch.setattr(token_counts, "TEXT_CHARS", 100)  # cut long texts, forget words
    monkeypatch.setattr(token_counts, "KNOWN_CHARS", 1_000)
    assert _counter().count(texts).tolist() == [_length(t) for t in texts]
