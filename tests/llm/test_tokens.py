"""Tokenising, token-id files, packing and Elias-Fano coding. All texts are made up for the tests."""

from __future__ import annotations

import bisect
import functools
import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blotter.llm import packing, token_files, tokens
from blotter.llm.common import read_table
from blotter.llm.elias_fano import EliasFano

ODD = [None, "", " ", "a  b\n\n c\t", "x<|endoftext|> y  <|endoftext|>", "unit\x1fseparator \x1c file", "déjà vu 漢字 🙂", "long " * 3_000]


@functools.cache
def _plain():
    return Tokenizer.from_str(tokens.vocabulary())


@functools.cache
def _encoder():
    return tokens.Encoder(tokens.vocabulary(), remembered=50)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab Z9.,'s\n\t\r\x0b\x1c\x85\xa0 é漢🙂<|"), max_size=40))
def test_encoder_equals_the_tokenizer(text):
    assert np.frombuffer(_encoder().encode(text), "<u4").tolist() == _plain().encode(text, add_special_tokens=False).ids


def test_evenly_spaced_texts_need_no_pattern_search(monkeypatch):
    encoder, text = tokens.Encoder(tokens.vocabulary(), remembered=5), "One line, of words.\nAnd one more line, of the same words."
    monkeypatch.setattr(tokens, "UNEVEN", None)
    for _ in range(3):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == _plain().encode(text, add_special_tokens=False).ids


def test_known_words_are_not_encoded_again_for_the_marks_after_them(monkeypatch):
    encoder, sent = tokens.Encoder(tokens.vocabulary()), []
    encoder.encode("So few words. Here, déjà vu!")
    library = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda text: sent.append(text) or library(text))
    text = "So words, few. Here! déjà, vu."
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == _plain().encode(text, add_special_tokens=False).ids
    assert "".join(sent) == ""


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 10**6), max_size=300))
def test_elias_fano_returns_every_number(gaps):
    values = np.cumsum(gaps) if gaps else np.zeros(0, int)
    coded = EliasFano.from_bytes(EliasFano.of(values).to_bytes())
    assert [coded.select(i) for i in range(coded.n)] == list(values)


def _docs(spark, texts):
    return spark.createDataFrame([(7 * i - 20, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, piece int")


def test_token_files_round_trip(spark, data_root):
    texts = ODD + [r.text for r in read_table(spark, os.path.join(data_root, "sf0.001"), "documents").collect()]
    found = sorted(token_files.token_files_digest(_docs(spark, texts)).collect())
    plain, start = _plain(), 0
    assert len(found) == len(texts)
    for i, (row, text) in enumerate(zip(found, texts)):
        ids = np.asarray([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(row) == (7 * i - 20, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.token_files_digest(_docs(spark, texts).limit(0)).count() == 0


def test_packing_keeps_every_token_once(spark):
    docs = _docs(spark, ODD)
    rows = packing.packed_documents(docs.union(docs)).collect()  # repeated rows are packed twice
    plain, sequences = _plain(), {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= packing.CAPACITY
    for i, text in enumerate(ODD):
        ids = np.asarray([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r.piece, r.start, r.ids) for r in rows if r.doc_id == 7 * i - 20)
        assert b"".join(p[2] for p in pieces[::2]) == ids.tobytes() and pieces[::2] == pieces[1::2]
    assert packing.packed_documents(docs.limit(0)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=200))
def test_sweep_needs_as_many_sequences_as_one_by_one_best_fit(lengths):
    counts = {n: lengths.count(n) for n in set(lengths)}
    moves = packing.sweep(counts, 50)
    used: dict[int, list[tuple[int, int]]] = {}
    ranks = {n: [] for n in counts}
    for length, rank, many, sequence, offset in moves:
        ranks[length] += range(rank, rank + many)
        for k in range(many):
            used.setdefault(sequence + k, []).append((offset, length))
    assert all(sorted(r) == list(range(counts[n])) for n, r in ranks.items())
    for parts in used.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and sum(parts[-1]) <= 50 and parts[0][0] == 0
    gaps, opened = [], 0
    for n in sorted(lengths, reverse=True):
        at = bisect.bisect_left(gaps, n)
        gap = gaps.pop(at) if at < len(gaps) else 50
        opened += gap == 50
        if gap > n:
            bisect.insort(gaps, gap - n)
    assert len(used) == opened
