"""Language identification on held-out texts over made-up vocabularies, and on odd rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from wellspark.llm import language_id


def test_kernels_are_shares_of_common_ngrams():
    grams = lambda t: {f" {t} "[i : i + n] for n in range(1, 5) for i in range(len(t) + 3 - n)}
    a, b = "the cat", "the hat"
    rows = language_id.presences([a.encode(), b.upper().encode()])
    shared = len(grams(a) & grams(b)) / np.sqrt(len(grams(a)) * len(grams(b)))
    assert abs(language_id._kernels(rows, rows)[0, 1] - shared) < 0.05  # hashing may join a few
    assert (language_id.presences([b"1  the -- cat 2"]) == rows[0]).all()


def test_whole_texts_count():
    long = b"abc " * 300_000 + b"zyx"
    end = language_id.presences([b"zyx"])[0] > 0
    assert (language_id.presences([long])[0][end] > 0).all()


def test_learns_from_given_rows_only(spark):
    rng = np.random.default_rng(8)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ei", "ung", "er"], "cc": ["да", "не", "ко", "ти"]}
    word = lambda lang: "".join(rng.choice(syllables[lang], 3))
    rows = [(i, " ".join(word(lang) for _ in range(8)), lang, "x") for i, lang in enumerate(list(syllables) * 60)]
    rows += [(900, None, "aa", "x"), (901, "12 3!", "bb", "x"), (902, "", None, "x"), (903, "kalomi", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = language_id.fit(docs, F.col("doc_id") < 90)
    got = {r.doc_id: r for r in language_id.identify(docs, model, ["doc_id"]).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, _ in rows[90:180]) and got[903].lang_pred == "aa"
    assert [(got[i].lang_pred, got[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language_id.fit(docs.limit(0), F.lit(True))
    assert {r.lang_pred for r in language_id.identify(docs, nothing, ["doc_id"]).collect()} == {"und"}


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language_id.language_id_job(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.98 * len(rows) > 0
