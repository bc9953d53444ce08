"""Documents packed into fixed-size token sequences by length patterns.

Only the lengths matter for packing, and there are at most as many as a
sequence has tokens. Patterns of a few lengths that fill a sequence exactly
are enumerated, non-negative least squares fits how often to use each one to
the histogram of lengths, and the counts are rounded down. What is left of
the histogram is packed best-fit, longest first. The plan is small and of
bounded size; each piece then finds its place by its number among the pieces
of its length.

A document is its token ids and an end id. Only documents longer than a
sequence are cut: into full pieces, after a first piece with the remainder.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspark.llm.common import read_table, written

CAPACITY = 1024
END_ID = 2
RANK_FILE = "byte_bpe_50k.tiktoken"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END_OF_TEXT = "<|endoftext|>"


# -- tokens ---------------------------------------------------------------------------------------

class TokenBytes(dict):
    """Token ids (little-endian 32-bit) of text units; a unit is encoded the first time it is asked for."""

    _UNIT = re.compile(r"\s*[^\W\d_]+(?!\w)|\s*\S+|\s+")
    _SEPARATORS = re.compile("[\x1c-\x1f]")  # white space for Python's patterns, not for the tokenizer's
    _MOST_UNITS = 250_000

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={_END_OF_TEXT: len(ranks)}
        )

    def __missing__(self, unit: str) -> bytes:
        ids = self.encoding.encode(unit, allowed_special="all") if _END_OF_TEXT in unit else self.encoding.encode_ordinary(unit)
        found = np.array(ids, "<u4").tobytes()
        if len(self) < self._MOST_UNITS:
            self[unit] = found
        return found

    def of(self, text: str) -> bytes:
        """Token ids of a text. No token reaches from a word into what follows it, so units are independent."""
        if self._SEPARATORS.search(text):
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        return b"".join([self[unit] for unit in self._UNIT.findall(text)])


@lru_cache(maxsize=2)
def _tokens(rank_file: str) -> TokenBytes:
    return TokenBytes(rank_file)


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document."""
    first = length % capacity or capacity
    return [(0, first)] + [(at, capacity) for at in range(first, length, capacity)]


def tokenized_pieces(
    docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, keep_ids: bool = True
) -> DataFrame:
    """One row per piece: key, piece, start, length, ids_crc32, where it was made, and its token ids if wanted.

    ``place`` numbers the pieces of equal length made by one task (``shard``).
    The result is written once, since a repeated task could number them anew.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, shard = _tokens(rank_file), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                keys, texts = (c.to_pylist() for c in batch.slice(at, 256).columns)
                rows = []
                for k, body in zip(keys, texts):
                    ids = tokens.of(body or "") + end
                    for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                        own = ids[4 * start : 4 * (start + length)]
                        rows.append((k, piece, start, length, zlib.crc32(own), shard, seen[length], own if keep_ids else None))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = ["key", "piece", "start", "length", "ids_crc32", "shard", "place", "ids"]
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.binary()]
    schema = "key long, piece int, start long, length long, ids_crc32 long, shard long, place long, ids binary"
    made = docs.select(docs[key].cast("long"), docs[text].cast("string")).mapInArrow(run, schema)
    return written(made if keep_ids else made.drop("ids"), "pieces")


# -- plan -----------------------------------------------------------------------------------------

def filling_patterns(counts: np.ndarray) -> np.ndarray:
    """All pairs and triples of present lengths that fill a sequence, longest first; 0 fills up a pair."""
    capacity = len(counts) - 1
    a, b = np.meshgrid(np.arange(1, capacity), np.arange(1, capacity), indexing="ij")
    c = capacity - a - b
    ok = (a >= b) & (b >= c) & (c >= 0) & (counts[a] > 0) & (counts[b] > 0) & ((c == 0) | (counts[np.maximum(c, 0)] > 0))
    return np.stack([a[ok], b[ok], c[ok]], axis=1)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 20, added: int = 200) -> np.ndarray:
    """Non-negative repeat counts whose use of each length is closest to ``counts`` in least squares.

    An active-set method: each round adds the patterns that reduce the error
    most, no two of them sharing a length, solves for the active ones and
    drops those that turn negative.
    """
    repeats = np.zeros(len(patterns))
    target = counts.astype(float)
    target[0] = 0
    active = np.zeros(0, int)

    def used(which: np.ndarray) -> np.ndarray:
        table = np.zeros((len(counts), len(which)))
        np.add.at(table, (patterns[which], np.arange(len(which))[:, None]), 1)
        table[0] = 0
        return table

    for _ in range(rounds):
        left = target - used(active) @ repeats[active] if len(active) else target
        gain = left[patterns].sum(axis=1)
        gain[active] = 0
        taken, fresh = np.zeros(len(counts), bool), []
        for p in np.argsort(-gain, kind="stable")[: 20 * added]:
            lengths = patterns[p][patterns[p] > 0]
            if gain[p] <= 1e-6 * max(1, target.max()) or len(fresh) == added:
                break
            if not taken[lengths].any():
                taken[lengths] = True
                fresh.append(p)
        if not fresh:
            break
        active = np.concatenate([active, fresh]).astype(int)
        while len(active):
            table = used(active)
            gram = table.T @ table
            gram[np.diag_indices_from(gram)] += 1e-6
            solved = np.linalg.solve(gram, table.T @ target)
            if (solved > 0).all():
                break
            active = active[solved > 0]
        repeats[:] = 0
        repeats[active] = solved if len(active) else 0
    return repeats


def best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns with repeat counts from best-fit packing, longest first, over a histogram of lengths."""
    capacity = len(counts) - 1
    open_: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            space = next((s for s in range(length, capacity + 1) if open_[s]), None)
            if space is None:
                each = capacity // length
                full, rest = divmod(left, each)
                for n, times in ((each, full), (rest, 1)):
                    if n and times:
                        open_[capacity - n * length].append(((length,) * n, times))
                break
            pattern, n = open_[space].pop()
            times = min(n, left)
            if n > times:
                open_[space].append((pattern, n - times))
            open_[space - length].append((pattern + (length,), times))
            left -= times
    return [group for groups in open_ for group in groups]


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and repeat counts that use up the histogram ``counts`` (index: length) exactly."""
    left = counts.astype(np.int64).copy()
    plan = []
    patterns = filling_patterns(left)
    if len(patterns):
        repeats = np.floor(fit_repeats(patterns, left) + 1e-6).astype(np.int64)
        for p in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            lengths, each = np.unique(patterns[p][patterns[p] > 0], return_counts=True)
            times = int(min(repeats[p], (left[lengths] // each).min()))
            if times:
                left[lengths] -= each * times
                plan.append((tuple(int(x) for x in patterns[p] if x), times))
    return plan + best_fit(left)


# -- places ---------------------------------------------------------------------------------------

def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; ``pieces`` come from ``tokenized_pieces``."""
    per_shard = written(pieces.groupBy("length", "shard").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_shard.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        counts[row.length] = row.n
    slots, sequence, used = [], 0, [0] * (capacity + 1)
    for pattern, times in plan_sequences(counts):
        offset = 0
        for length in pattern:
            slots.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    slots.sort()
    lengths, firsts, sequences, offsets = np.array(slots, np.int64).reshape(-1, 4).T

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = lengths << 48 | firsts
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            slot = np.searchsorted(starts, length << 48 | number, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequences[slot] + number - firsts[slot]), pa.array(offsets[slot])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = per_shard.select("length", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    kept = [c for c in pieces.columns if c not in ("shard", "place")]
    numbered = pieces.join(before, ["length", "shard"]).select(*kept, (F.col("before") + F.col("place")).alias("number"))
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema if f.name != "number"]
    return numbered.mapInArrow(place, ", ".join([*kinds, "sequence_id long", "offset long"]))


def pack_documents(
    docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, keep_ids: bool = True
) -> DataFrame:
    """Pieces of all documents with their place in a sequence.

    Columns: the key, piece, start, length, ids_crc32, sequence_id, offset,
    and ``ids`` (little-endian 32-bit token ids) if wanted. A NULL or empty
    text is a piece of one end id; rows that repeat a key are packed like
    any others.
    """
    pieces = tokenized_pieces(docs, rank_file, key, text, capacity, keep_ids)
    return pack(pieces, capacity).withColumnRenamed("key", key)


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, packed into sequences of 1,024 tokens."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return pack_documents(read_table(spark, folder, "documents"), rank_file, keep_ids=False)
