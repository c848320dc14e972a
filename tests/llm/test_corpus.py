"""Near duplicates, mixing, archives, vector search and URL filters. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np

from blotter.llm import components, mixing, near_duplicates, vector_search, warc
from blotter.llm.common import read_table
from blotter.llm.dart_minhash import signature


def test_signatures_agree_as_often_as_weighted_sets_overlap():
    rng = np.random.default_rng(3)
    elements = rng.integers(1, 2**63, 300).astype(np.uint64)
    a, b = rng.uniform(0.2, 3, 300), rng.uniform(0.2, 3, 300)
    same = [np.mean(signature(e, a, 128) == signature(e, b, 128)) for e in (elements ^ np.uint64(k) for k in range(60))]
    assert abs(np.mean(same) - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.02


def _classes(texts):
    """Classes by comparing all pairs: the brute-force version."""
    runs = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in ((t or "").split() for t in texts)]
    label = list(range(len(texts)))
    for i, a in enumerate(runs):
        for j in range(i):
            if len(a & runs[j]) >= 0.8 * len(a | runs[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_near_duplicates_equal_the_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(5_000)]
    texts = [None, "", "one", "one", "two words", " two\nwords "]
    for _ in range(30):
        base = rng.choices(words, k=rng.randint(30, 400))
        for edits in (0, 0, 1, 2, 8):
            copy = list(base)
            for _ in range(edits * len(base) // 100):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, class_id string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == _classes(texts)
    kept = near_duplicates.keep_first(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(_classes(texts))
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_copies_that_only_resemble_their_original_stay_with_it(spark):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(400)]
    texts = [" ".join(base)]
    for k in range(150):  # each shares 0.82 of the runs with the original, and about 0.7 with the others
        copy = list(base)
        for at in rng.sample(range(5, 390, 6), 8):
            copy[at] = f"x{k}_{at}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs).select("class_id", "class_size").collect()} == {(0, 151)}


def test_pairs_in_a_crowd_of_related_texts_are_found(spark, monkeypatch):
    rng = random.Random(12)
    passage, texts = [f"w{i}" for i in range(300)], []
    for k in range(600):  # all share 0.6 of their runs, every third has a near copy
        base = passage + [f"x{k}_{i}" for i in range(100)]
        texts.append(" ".join(base))
        if k % 3 == 0:
            copy = list(base)
            for at in rng.sample(range(5, 390, 6), rng.randint(1, 7)):
                copy[at] = f"y{k}_{at}"
            texts.append(" ".join(copy))
    expected = {i: (c if c != i else None) for i, c in enumerate(_pairs_in_order(texts))}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    compared, plain = [], near_duplicates.similar_pairs
    monkeypatch.setattr(near_duplicates, "similar_pairs", lambda pairs, *more: (compared.append(pairs.count()), plain(pairs, *more))[1])
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    copies = [i for i, c in expected.items() if c is not None]
    assert sum(found[i] == expected[i] for i in copies) >= 0.9 * len(copies)
    assert all(found[i] in (i, expected[i]) for i in found)
    assert sum(compared) < 0.5 * len(texts) ** 2 / 2


def test_no_pair_in_a_crowd_of_related_texts_is_lost(spark):
    rng = np.random.default_rng(6)
    words = [[f"w{k}_{i}" for i in range(100)] for k in range(80)]
    words[41] = words[40][:95] + ["other"] * 5  # the only similar pair
    darts = rng.integers(0, 256, (80, 150)).astype(np.uint8)
    darts[41] = darts[40]
    darts[41, 5:35] += 1  # agrees with its like in 120 of 150 darts, but not in those after the band they share
    first = spark.createDataFrame([(k, [7], bytearray(d.tobytes())) for k, d in enumerate(darts)], "node long, bands array<bigint>, darts binary")
    texts = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(words)], "node long, text string")
    links, joined = near_duplicates.linked_nodes(first, texts)
    assert [(r.a, r.b) for r in links.collect()] == [(40, 41)]
    assert {tuple(r) for r in joined.select("node", "component").collect()} == {(40, 40), (41, 40)}


def test_a_crowd_of_altered_copies_is_classed_without_comparing_all_pairs(spark, monkeypatch):
    rng = random.Random(15)
    base, texts = [f"w{i}" for i in range(150)], []
    for k in range(300):  # from 0.93 of the original's runs down to a third of them; the original itself is missing
        copy = list(base)
        for at in rng.sample(range(5, 145), rng.choice((1, 2, 3, 8, 12, 20))):
            copy[at] = f"x{k}_{at}"
        texts.append(" ".join(copy))
    first = spark.createDataFrame([(k, [7]) for k in range(len(texts))], "node long, bands array<bigint>")
    nodes = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    compared, plain = [], near_duplicates.similar_pairs
    monkeypatch.setattr(near_duplicates, "similar_pairs", lambda pairs, *more: (compared.append(pairs.count()), plain(pairs, *more))[1])
    found = {r.node: r.component for r in near_duplicates.linked_nodes(first, nodes)[1].collect()}
    assert [found.get(i, i) for i in range(len(texts))] == _classes(texts)
    assert sum(compared) < 0.2 * len(texts) ** 2 / 2


def _pairs_in_order(texts):
    """The class of each text of a crowd in which a near copy directly follows its original."""
    runs = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    return [i - 1 if i and len(runs[i] & runs[i - 1]) >= 0.8 * len(runs[i] | runs[i - 1]) else i for i in range(len(texts))]


def test_texts_that_repeat_their_content_stay_with_the_single_text(spark):
    rng = random.Random(9)
    texts = []
    for times in (2, 3, 5) * 10:
        base = " ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randint(50, 300)))
        texts += [base, " ".join([base] * times)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert [i for i in found if found[i] != i - i % 2] == []


def test_long_texts_with_one_changed_word_are_compared_each_for_itself(spark):
    texts = []
    for k in range(6):
        first = [f"w{k}_{i}" for i in range(5_000)]
        second = first[:2_000] + ["other"] + first[2_001:]
        third = list(second)  # shares 0.8000 of its runs with the second text, and 0.798 with the first
        for at in range(2_020, 2_020 + 111 * 20, 20):
            third[at] = "new"
        texts += [" ".join(t) for t in (first, second, third)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.class_id, r.class_size, r.links) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (i - i % 3, 3, (1, 2, 1)[i % 3]) for i in range(len(texts))}


def test_one_row_of_each_class_is_kept_whatever_the_ids(spark):
    a, b, c, d, e, f, g = (" ".join(f"{k}{i}" for i in range(100)) for k in "abcdefg")
    rows = [(1, a), (1, a), (None, a),  # repeated rows, and a copy without an id
            (None, b), (None, b), (None, b + " end"), (None, e),  # classes without any id
            (2, c), (3, d), (3, c),  # an id on a text of its own and on a later copy
            (4, f), (4, g)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text[0]) for r in near_duplicates.keep_first(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, "a"), (None, "b"), (None, "e"), (2, "c"), (3, "d"), (4, "f"), (4, "g")], key=str)
    classes = near_duplicates.near_duplicates(docs).collect()
    assert sorted(r.class_size for r in classes) == [1, 1, 1, 1, 2, 2, 3, 3, 3, 3, 3, 3]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 100 + i) for i in range(1, 50)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 150)}


def _targets(sizes):
    """Share by weight, cut at three times the size, share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    free, left, target = set(names), sum(sizes.values()), {}
    while over := [s for s in free if left * weight[s] / sum(weight[f] for f in free) > 3 * sizes[s] + 1e-9]:
        for s in over:
            target[s] = 3 * sizes[s]
        free -= set(over)
        left = sum(sizes.values()) - sum(target.values())
    return target | {s: left * weight[s] / sum(weight[f] for f in free) for s in free}


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(0, 40) or None, rng.choice(["a"] * 20 + ["b", "B", "é", "", None, "tiny"]), "x") for i in range(4_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    found = {r.doc_id: r for r in mixing.mix_sources(docs).collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, text, source, _ in rows:
        sizes[source] += len((text or "").split())
        taken[source] += found[i].taken
        assert found[i].taken <= 3 * found[i].size and found[i].size == len((text or "").split())
    for source, target in _targets(sizes).items():
        assert abs(taken[source] - target) <= 20
        assert all(abs(found[i].target - target) < 1e-6 for i, _, s, _ in rows if s == source)
    repeated = mixing.repeat_by_plan(docs)
    assert repeated.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in repeated.collect()) == sum(taken.values())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_documents_are_taken_by_their_own_odds(spark):
    rng = random.Random(6)
    rows = [(i, "word " * rng.choice([1, 20, 300, 3_000]), rng.choice("abbb")) for i in range(3_000)] * 2  # every row is repeated
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    chance = {r.doc_id: r.u for r in docs.select("doc_id", mixing._chance().alias("u")).collect()}
    found = {r.doc_id: r for r in mixing.mix_sources(docs).collect()}
    for source in "ab":
        texts = {i: text for i, text, s in rows if s == source}
        size = 2 * sum(len(t) // 5 for t in texts.values())
        share = found[next(iter(texts))].target / size
        whole, rest = int(share), share % 1
        pull = {i: 1000 * len(t) // (len(t) + 2_000) for i, t in texts.items()}
        mean = 2 * sum(pull[i] * len(t) // 5 for i, t in texts.items()) / size
        own = {i: rest + min(rest, 1 - rest) / 2 * (p - mean) / 1000 for i, p in pull.items()}
        assert all(0 < p < 1 for p in own.values())
        assert abs(2 * sum(p * len(texts[i]) / 5 for i, p in own.items()) - rest * size) < 1e-4 * size
        order = sorted(texts, key=lambda i: chance[i] / (1 - chance[i]) / (own[i] / (1 - own[i])))
        extra = [i for i in order if found[i].taken > whole * found[i].size]
        assert extra == order[:len(extra)] and 0 < len(extra) < len(order)
        assert abs(sum(2 * found[i].taken for i in texts) - found[order[0]].target) <= 6_000


def test_archive_round_trip(spark):
    long = "<p>" + "é" * 100
    inside = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 5
    rows = [(5, "http://a/x y\r\nz", long), (3, None, long), (9, "http://b", long), (1, "http://c", None), (2, "http://d", None),
            (7, "http://e", inside), (8, "http://f", inside), (4, "http://g", "short"), (6, "http://h", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: tuple(r)[1:] for r in warc.archive_digest(pages).collect()}
    first = {5: 3, 9: 3, 8: 7}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert found[page] == (len(payload), hashlib.sha256(payload).hexdigest(),
                               "revisit" if page in first else "response", first.get(page))
    assert warc.archive_digest(pages.limit(0)).count() == 0


def test_repeated_vectors_count_once(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES_PER_BLOCK", 2)  # several parts
    monkeypatch.setattr(vector_search, "BLOCKS_PER_TASK", 2)
    rows = [(i, [i / 64, 1.0]) for i in range(30)] * 3 + [(29, [9.0, 9.0]), (None, [1.0, 1.0])]
    found = vector_search.embedding_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert [(r.vec_id, r.score) for r in found.filter("query_id = 20").orderBy("rank").collect()] == [
        (i, 20 * i + 4096) for i in range(29, 8, -1) if i != 20]
    assert vector_search.embedding_neighbours(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def _check_search(spark, vectors):
    odd = [(1000, None), (1001, [None] * 40), (1002, [float("nan")] * 40), (1003, [float("inf")] * 40)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in vector_search.embedding_neighbours(table).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v in vectors.items()}
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        assert found[q] == [(i, -s) for s, i in scores[:20]]


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    _check_search(spark, {i: rng.integers(-3, 4, 40) / 64 for i in range(500)})  # many ties
    _check_search(spark, {i: rng.normal(0, 1, 40) for i in range(15)})  # fewer than twenty others
    _check_search(spark, {i: rng.integers(-2**22, 2**22, 40).astype(float) for i in range(60)})  # beyond exact floating point


def test_a_page_with_two_payloads_keeps_both(spark):
    shared, own = "s" * 200, "o" * 200
    rows = [(3, "u", shared), (5, "u", shared), (5, "u", own), (5, "u", own), (7, "u", own)]
    found = warc.archive_digest(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or 0) for r in found) == sorted([
        (3, 200, sha(shared), "response", 0), (5, 200, sha(shared), "revisit", 3), (5, 200, sha(own), "response", 0),
        (5, 200, sha(own), "response", 0), (7, 200, sha(own), "revisit", 5)])
