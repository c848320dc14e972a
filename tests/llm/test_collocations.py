"""Quotient filters and collocations against plain counting. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.llm import collocations, quotient_filter as qf
from blotter.llm.common import read_table

KEYS = st.dictionaries(st.integers(0, 2**64 - 1), st.integers(1, 10**12), min_size=1, max_size=60)


def _sorted(counts):
    keys = qf.permute(np.array(list(counts), np.uint64))
    order = np.argsort(keys)
    return keys[order], np.array(list(counts.values()))[order]


@settings(max_examples=200, deadline=None)
@given(KEYS, st.integers(1, 12))
def test_filters_lose_nothing(counts, shared):
    keys, numbers = _sorted(counts)
    found = {}
    for top in set((keys >> np.uint64(64 - shared)).tolist()):
        own = keys >> np.uint64(64 - shared) == top
        back, n = qf.unpack(qf.pack(keys[own], numbers[own], shared), shared, top)
        found.update(zip(qf.restore(back).tolist(), n.tolist()))
    assert found == counts


@settings(max_examples=100, deadline=None)
@given(st.lists(KEYS, min_size=1, max_size=5))
def test_merged_filters_add_up(tables):
    keys, totals, place = qf.merge([qf.pack(*_sorted(t)) for t in tables])
    assert dict(zip(qf.restore(keys).tolist(), totals.tolist())) == sum(map(Counter, tables), Counter())
    assert keys[place].tolist() == [k for t in tables for k in _sorted(t)[0].tolist()]


def _plain(rows, least, longest, top):
    """Collocations by counting every phrase in a dictionary."""
    counts, n, result = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", text or ""):
            words = re.findall("[^ \t]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece))
            n[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    around[p[i:i + k]] = max(around[p[i:i + k]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * around[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(result)


def test_collocations_equal_plain_counting(spark, monkeypatch):
    rng = random.Random(5)
    words = ["The", "the", "É", "é", "sea", "SHORE", "a b", "🙂", "x" * 3_000]
    texts = [None, "", " ,\t. ", "the the the the the the"] + [
        "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(rng.randrange(120))) for _ in range(150)]
    rows = [(rng.choice(["en", "de", None]), t, 1) for t in texts]
    docs = spark.createDataFrame(rows, "lang string, text string, n int").repartition(5)
    monkeypatch.setattr(collocations, "BLOCK_WORDS", 400)  # many blocks, ranges and slices
    monkeypatch.setattr(collocations, "PART_WORDS", 500)
    monkeypatch.setattr(collocations, "SLICE_BYTES", 200)
    for least, longest in ((3, 4), (10, 3)):
        found = collocations.collocations(docs, least, longest, top=40)
        assert sorted(map(tuple, found.collect())) == _plain([r[:2] for r in rows], least, longest, 40)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_no_file_holds_many_blocks(spark, monkeypatch):
    docs = spark.range(400).selectExpr("'en' AS lang", "'one two three four five' AS text").coalesce(1)
    tables, plain = {}, collocations.stored
    monkeypatch.setattr(collocations, "BLOCK_WORDS", 50)
    monkeypatch.setattr(collocations, "stored", lambda df, name, *more: tables.setdefault(name, plain(df, name, *more)))
    assert collocations.collocations(docs).count() == 2
    for name in ("word-blocks", "numbered-blocks", "blocks-2", "blocks-3"):
        files = tables[name].groupBy(F.input_file_name()).count().collect()
        assert sum(r["count"] for r in files) == 45 and max(r["count"] for r in files) <= 8


def test_collocations_of_whole_documents(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.01"), "documents")
    found = sorted(map(tuple, collocations.collocations(docs).collect()))
    assert found and found == _plain([tuple(r) for r in docs.select("lang", "text").collect()], 30, 4, 2_000)
