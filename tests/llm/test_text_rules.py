"""Quality rules, the byte classifier and line removal on small made-up texts."""

from __future__ import annotations

import numpy as np

from wellspark.llm import line_dedup, quality_classifier, quality_rules

CLEAN = " ".join(f"plain{i} words follow here" for i in range(12))


def test_measures_and_verdicts(spark):
    rows = [
        (1, CLEAN), (2, None), (3, ""), (4, "one two three four five " * 6), (5, CLEAN.upper()),
        (6, "a## b** c$$ d%% e&& f|| g<> h## i** j$$ k%%"), (7, "x\n y \nx\n\n \nx"), (8, "é ß\x1fz 漢字"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in quality_rules.measure_and_judge(docs).collect()}
    assert (got[1].n_words, got[1].n_repeat_words, got[1].kept) == (48, 0, True)
    assert got[2][1:] == got[3][1:] == (0, 0, 0, 0, 0, True, False)
    assert (got[4].n_repeat_words, got[4].base_failed) == (30, True)
    assert not got[5].base_failed and not got[5].kept
    assert got[6].n_symbols == 22 and not got[6].kept
    assert got[7].n_dup_lines == 2
    assert (got[8].n_words, got[8].word_chars) == (2, 7)
    kept = quality_rules.keep_good(docs.withColumnRenamed("text", "body").withColumnRenamed("doc_id", "kept"), text="body")
    assert [tuple(r) for r in kept.collect()] == [rows[0]]


def test_capitals_of_every_script():
    shouting = lambda text: quality_rules.shouting(quality_rules.TextStats(text.encode()))
    for clean in ("Ракета NASA летит к Луне", "Ο πύραυλος της NASA πετά", "أطلقت وكالة NASA صاروخا", "NASA发射了一枚新的火箭", "Plain text of NASA"):
        assert not shouting(clean)
    assert shouting("РАКЕТА ЛЕТИТ к ЛУНЕ") and shouting("PLAIN TEXT") and not shouting("123")


def test_repeated_words_match_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(200):
        words = [bytes([97 + w]) for w in rng.integers(0, 3, rng.integers(0, 40))]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert quality_rules.TextStats(b" ".join(words)).repeated_words == len(covered)


def test_cascade_prefers_cheap_rejections():
    rejected = np.array([[1, 1, 0], [1, 1, 0], [0, 0, 1], [0, 1, 0]], bool)
    assert quality_rules.order_by_yield(np.array([1.0, 10.0, 1.0]), rejected) == [0, 2, 1]


def test_classifier_learns_and_covers_whole_texts(spark):
    rng = np.random.default_rng(1)
    word = lambda: "".join(chr(97 + c) for c in rng.integers(0, 26, 6))
    rows = [(i, " ".join(word() + ("### " if i % 2 else " ") for _ in range(40)), i % 2) for i in range(160)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(999, None), (998, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - bad) for i, _, bad in rows], "doc_id long, quality int")
    net = quality_classifier.fit(docs, labels, "quality", labels.doc_id < 120)
    got = {r.doc_id: r.score for r in quality_classifier.score(docs, net, ["doc_id"]).collect()}
    right = sum((got[i] > 0.5) != bool(bad) for i, _, bad in rows if i >= 120)
    assert right >= 38 and got[999] == got[998] and all(0 <= s <= 1 for s in got.values())
    long = (b"x" * 5000) + b"end"
    assert bytes(quality_classifier.chunks_of(long)[-1]).rstrip(b"\0").endswith(b"end")


def test_scores_are_chances_where_labels_are_uneven():
    rng = np.random.default_rng(6)
    texts = [bytes(rng.integers(97, 123, 60).astype(np.uint8)) for _ in range(400)]  # nothing tells the labels apart
    examples = [([quality_classifier.chunks_of(t)[0].tobytes()], int(i % 10 > 0)) for i, t in enumerate(texts)]
    net = quality_classifier.train(examples, epochs=1)
    assert abs(net.probabilities(texts).mean() - 0.9) < 0.05


def test_lines_repeated_by_one_site_only(spark):
    rows = [(i, "a", f"menu\ntext {i}\n\n menu ") for i in range(6)] + [(i, "b", f"menu\nother {i}") for i in range(10, 13)]
    rows += [(20, None, None), (21, "a", "")]
    pages = spark.createDataFrame(rows, "id long, site string, text string")
    got = {r.id: (r.text, r.gone) for r in line_dedup.drop_boilerplate(pages, "site", dropped="gone").collect()}
    assert got[0] == ("text 0\n", 2) and got[10] == ("other 10", 1)
    assert got[20] == (None, 0) and got[21] == ("", 0) and len(got) == len(rows)


def test_small_sites_lose_repeated_lines_only(spark):
    rows = [(i, "four", f"menu\ntext {i}") for i in range(4)] + [(10, "one", "menu\nonly page")]
    rows += [(20 + i, "eighteen", f"legal\npage {i}" if i < 4 else f"page {i}") for i in range(18)]
    pages = spark.createDataFrame(rows, "id long, site string, text string")
    got = {r.id: r.text for r in line_dedup.drop_boilerplate(pages, "site").collect()}
    assert got == {**{i: f"text {i}" for i in range(4)}, 10: "menu\nonly page", **{20 + i: f"page {i}" for i in range(18)}}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert quality_rules.measure_and_judge(docs).count() == 0
    assert line_dedup.drop_boilerplate(docs, "source").count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_classifier.keep_good(docs, labels).count() == 0
