"""Quality rules, quality classifier and language identification. All texts are made up for the tests."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from blotter.llm import language_id, quality_model, quality_rules
from blotter.llm.common import held_out, read_table

ODD = [None, "", " \n\t ", "one", "a b c d e f g h " * 4, "x\ny\nx\n\n y\nx", "#$ <b> | & ünï 漢字", "tab\tbreak\x0bform\x0cend",
       " ".join(f"w{i}" for i in range(30_000)), "same line of eight words here you see\n" * 3]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_words string, kept string, _language string"


def _docs(spark, texts, lang=None):
    return spark.createDataFrame([(i, t, lang, None, None, "own", "own", "own") for i, t in enumerate(texts)], DOCS)


def _expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_rule_counts_equal_a_plain_count(spark, data_root):
    real = [r.text for r in read_table(spark, os.path.join(data_root, "sf0.001"), "documents").select("text").collect()]
    texts = ODD + real
    found = {r.doc_id: tuple(r)[1:7] for r in quality_rules.quality_rules(_docs(spark, texts)).collect()}
    assert found == {i: _expected(t) for i, t in enumerate(texts)}


def test_rules_keep_prose_and_drop_junk(spark):
    prose = "the river and the town of it was in a valley that is green, with old bridges by the mill and a road to every farm."
    junk = " ".join(f"cell{i} |" for i in range(40))
    docs = _docs(spark, [prose, junk, None, prose])
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3]
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_quality_classifier_ranks_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = read_table(spark, folder, "labels")
    found = quality_model.score_quality(read_table(spark, folder, "documents"), labels)
    assert found.count() == 10_000
    judged = found.join(labels, "doc_id").filter("held_out and quality is not null").collect()
    assert sum(r.predicted == r.quality for r in judged) > 0.97 * len(judged)


@pytest.mark.parametrize("labelled", [[], [(1, 1, 0), (2, 1, 0)], [(1, None, 0)]])
def test_quality_scores_exist_for_odd_texts_and_few_labels(spark, labelled):
    labels = spark.createDataFrame(labelled, "doc_id long, quality int, toxic int")
    found = quality_model.score_quality(_docs(spark, ODD), labels).collect()
    assert len(found) == len(ODD) and all(0 <= r.score <= 1 for r in found)


def test_language_of_held_out_documents(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.1"), "documents")
    found = language_id.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in found) > 0.98 * len(found)


def test_language_of_odd_texts(spark):
    docs = _docs(spark, [*ODD, "12 34 !"], "en")
    found = {r.doc_id: r for r in language_id.identify_languages(docs).collect()}
    for i, text in enumerate([*ODD, "12 34 !"]):
        assert (found[i].lang_pred == "und") == (not re.search(r"[^\W\d_]", text or ""))
        assert 0 <= found[i].score <= 1
    kept = language_id.keep_identified(docs)
    assert kept.columns == docs.columns
    nothing_learned = language_id.identify_languages(_docs(spark, ODD)).collect()
    assert {r.lang_pred for r in nothing_learned} == {"und"}


def test_a_fifth_of_all_documents_is_held_out(spark):
    assert 0.18 < spark.range(10_000).filter(held_out("id")).count() / 10_000 < 0.22


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["½ ² Ⅷ 12", "_ ٣", "é", "² a"])], "doc_id long, text string")
    known = spark.createDataFrame([(i, "en", "some words to learn from") for i in range(20)], "doc_id long, lang string, text string")
    classifier = language_id.Classifier(language_id.language_dictionaries(known))
    assert [classifier.classify(r.text)[0] for r in docs.collect()] == ["und", "und", "en", "en"]


def test_a_long_word_in_capitals_takes_no_longer_than_others(spark):
    docs = spark.createDataFrame([(0, "A" * 100_000 + "a"), (1, "AB 1C2D É É9É Ab aBC A"), (2, "A" * 100_000)], "doc_id long, text string")
    found = docs.select("doc_id", quality_rules.text_statistics().alias("s")).select("doc_id", "s.n_capital_words")
    assert dict(map(tuple, found.collect())) == {0: 0, 1: 3, 2: 1}


def test_words_in_one_bucket_are_one_feature(monkeypatch):
    monkeypatch.setattr(quality_model, "WORD_BUCKETS", 8)
    text = " ".join(f"w{i}" for i in range(1_000))
    index, value = quality_model.features(text, 5.0)
    own = len(quality_model.STRUCTURE)
    assert list(index) == list(range(own + 8)) and abs((value[own:] ** 2).sum() - 1) < 1e-9
