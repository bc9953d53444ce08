"""The packed result of the pipeline holds the documents' tokens; no stage sends a large table through the driver."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from wellspark.llm import simhash_dedup


def test_sequences_can_be_built_from_the_result(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    bodies = ["A short text.", "Another one, a little longer.", "word " * 1500]
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, text string")
    found = {}
    for r in sorted(corpus_pipeline.pack_sequences(spark, docs, "").collect(), key=lambda r: (r.doc_id, r.piece)):
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert {i: library.decode(ids[:-1]) for i, ids in found.items()} == dict(enumerate(bodies))


def test_search_for_near_duplicates_sends_no_table_through_the_driver(spark, tmp_path, monkeypatch):
    plans, group = [], simhash_dedup.components

    def watched(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return group(links)

    monkeypatch.setattr(simhash_dedup, "components", watched)
    docs = spark.createDataFrame([(1, "one two three four"), (2, "one two three four"), (3, "some other text")], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    assert len(plans) == 1 and "Broadcast" not in plans[0]
