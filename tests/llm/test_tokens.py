"""Packing, piece encoding and the language model against public tokenizers and brute force."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from wellspark.llm import ngram_trie, packing, piece_encoding

TOKENIZERS = os.environ["TOKENIZER_DIR"]
#: Made-up fragments, odd characters and control marks among them, to build texts from.
FRAGMENTS = [
    " ", "  ", "\n", "a", "the", " the", "é", "ß", "漢", "\x00", "\t", "▁", "!!", "...", "1234", "²", "\x1c", "\xa0", "<s>",
    "<0x41>", "<|endoftext|>", "🙂", "aaaaaaa", "ing", "\r\n", "'s", "_x", "                  ", "é",
]


def texts(n: int) -> list[str]:
    rng = random.Random(4)
    return ["".join(rng.choice(FRAGMENTS) for _ in range(rng.randint(0, 14))) for _ in range(n)]


def test_pieces_equal_the_library_both_ways():
    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    own, library = piece_encoding.PieceCodec(file), sentencepiece.SentencePieceProcessor(model_file=file)
    for text in texts(2000):
        ids = library.encode(text)
        assert own.encode(text) == ids and own.decode(ids) == library.decode(ids)


def test_encoded_table(spark):
    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "A text."), (3, "A text.")], "doc_id long, text string")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    got = [(r.doc_id, r.ids) for r in piece_encoding.encode_texts(docs, file, ["doc_id"]).collect()]
    assert sorted(got) == [(1, []), (2, []), (3, library.encode("A text.")), (3, library.encode("A text."))]


def test_packed_sequences_hold_every_token_once(spark):
    ranks = os.path.join(TOKENIZERS, packing.RANK_FILE)
    library = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    bodies = [None, "", *texts(300), "long text " * 900]
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, text string").repartition(4)
    rows = packing.pack_documents(docs, ranks, capacity=64).collect()
    found, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(found.setdefault(r.doc_id, [])) and r.length == len(ids) <= 64
        found[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(bodies)}
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / 64) + 2
    assert packing.pack_documents(docs.limit(0), ranks).count() == 0


@pytest.mark.parametrize("counts", [[0, 5, 0, 7, 2], [0, 0, 0, 0, 3], [0, 0, 0, 0, 0], [0, 1, 1, 1, 1]])
def test_plans_use_up_the_histogram(counts):
    used = Counter()
    for pattern, times in packing.plan_sequences(np.array(counts)):
        assert sum(pattern) <= 4
        used.update({length: n * times for length, n in Counter(pattern).items()})
    assert used == Counter({i: c for i, c in enumerate(counts) if c})


def test_monotone_sequences():
    rng = np.random.default_rng(2)
    for top in (3, 1000, 2**45):
        values = np.unique(rng.integers(0, top, 700))
        coded = ngram_trie.EliasFano(len(values), *ngram_trie.EliasFano.encode(values))
        assert (coded[np.arange(len(values))] == values).all()
        asked = np.concatenate([values, rng.integers(0, 2 * top, 700)])
        expected = np.where(np.isin(asked, values), np.searchsorted(values, asked), -1)
        assert (coded.find(asked) == expected).all()


def test_rare_successors_of_a_very_frequent_context():
    n = np.array([2, 1, 40, 10**8 - 10**6])
    total, words = np.full(4, 10**8), np.arange(4)
    shard = ngram_trie.build_shard(np.zeros(4, np.int64), words, n, total, 4, 0.75)
    codes, rest = (np.frombuffer(shard[a], ngram_trie.ARRAYS[a]) for a in ("shares", "rest"))
    shares = ngram_trie.share_of(codes)
    assert np.allclose(shares, (n - 0.75) / total, rtol=1e-3)
    assert shares.sum() + ngram_trie.share_of(rest)[0] <= 1 + 1e-12
    assert ngram_trie.count_of(codes, total, 0.75)[:3].tolist() == [2, 1, 40]


def test_a_sequence_is_encoded_in_little_more_than_its_own_room():
    values = np.arange(1_000_000) * 5000 + 7
    tracemalloc.start()
    parts = ngram_trie.EliasFano.encode(values)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * values.nbytes
    sequence = ngram_trie.EliasFano(len(values), *parts)
    assert np.array_equal(sequence[np.arange(0, len(values), 997)], values[::997])
