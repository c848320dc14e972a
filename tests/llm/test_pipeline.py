"""The stages from raw documents to packed sequences, one after the other."""

from __future__ import annotations

import os

import corpus_pipeline
from blotter.llm.common import read_table, stored


def test_stages_in_a_row(spark, data_root):
    given = read_table(spark, os.path.join(data_root, "sf0.001"), "documents")
    sound = given.filter("lang = 'en' and length(text) > 800").orderBy("doc_id").first()
    # Made up for the test: an exact copy, a copy with a null id, a null text, an empty one and one of a few words.
    odd = [sound.asDict() | changes for changes in (
        {"doc_id": 9_000_001}, {"doc_id": None}, {"doc_id": 9_000_002, "text": None}, {"doc_id": 9_000_003, "text": ""}, {"doc_id": 9_000_004, "text": "few words"})]
    docs = given.unionByName(spark.createDataFrame([tuple(r[c] for c in given.columns) for r in odd], given.schema))
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "pipeline-test")
        left[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == given.columns or name == "packing"
    assert {9_000_001, None} <= set(left["quality rules"]) and not {9_000_002, 9_000_003, 9_000_004} & set(left["quality rules"])
    assert len(left["quality rules"]) >= len(left["language identification"]) >= len(left["near duplicates"]) > 0
    assert len({9_000_001, None, sound.doc_id} & set(left["near duplicates"])) == 1  # one of the copies stays
    assert set(left["source mixing"]) <= set(left["near duplicates"]) and set(left["packing"]) == set(left["source mixing"])
