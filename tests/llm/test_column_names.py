"""Text operators keep extra columns whose names look like their own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wellspark.llm import exact_dedup, language_id, line_dedup, quality_classifier, quality_rules, simhash_dedup

NAMES = ("_lines", "_site", "_key", "_label", "_text", "_passes_rules", "_quality_score", "_doc", "id", "body", "slot", "k0")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "plain words " + " ".join(f"w{i}x{k}" for k in range(40)), "en", "a") for i in range(12)]
    base = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return base.select("*", *[F.lit("own").alias(name) for name in NAMES])


def test_filters_keep_every_column(spark, docs):
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("_key"))
    for kept in (
        line_dedup.drop_boilerplate(docs, "source"), quality_rules.keep_good(docs), simhash_dedup.keep_one(docs),
        quality_classifier.keep_good(docs, labels),
    ):
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.select(*NAMES).collect()} == {("own",) * len(NAMES)}


def test_results_do_not_mix_up_columns(docs):
    assert exact_dedup.resolve(docs, exact_dedup.build_index(docs)).where("kept").count() == 12
    model = language_id.fit(docs, F.lit(True))
    assert {r.lang_pred for r in language_id.identify(docs, model, docs.columns).collect()} == {"en"}
