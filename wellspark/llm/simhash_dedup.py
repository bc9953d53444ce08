"""Near-duplicates by SimHash fingerprints, found through Golay-code keys.

A fingerprint has 64 bits, each the majority of that bit over the XXH64
hashes of the text's word shingles. Fingerprints that differ in at most three
bits are linked, and a component is everything reachable over links.

Search keys. The fingerprint is cut into segments of 22, 21 and 21 bits. The
binary Golay code assigns each segment to the codeword within three bits of
it, and the segments that differ from a given one in at most one bit fall on
one or six codewords. Three differing bits can spread over the segments in
two ways only: some segment is equal and another differs in at most one bit,
or each segment differs in exactly one. One side of the join carries a
segment's own codeword and the other side all codewords around it, so each
case meets on a key of 33 bits or more. Every match is verified on the whole
fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, permutations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.llm.common import map_text, read_table, written
from wellspark.llm.components import components

SHINGLE = 3
DISTANCE = 3
SEED = 42
_SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


# -- fingerprints ---------------------------------------------------------------------------------

def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The 64-bit fingerprint of a text as a signed number; zero for a text without words."""
    words = (text or b"").lower().split()  # bytes: lower-cases A-Z only, splits at ASCII white space only
    if not words:
        return 0
    if len(words) <= shingle:
        return int(np.int64(np.uint64(_majority([b" ".join(words)]))))
    return int(np.int64(np.uint64(_majority(map(b" ".join, zip(*(words[i:] for i in range(shingle))))))))


def _majority(shingles) -> int:
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        block = hashes[at : at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """Columns ``keep`` and the fingerprint of each whole text as a long ``simhash``."""
    make = lambda: lambda texts: [[fingerprint(t, shingle) for t in texts.to_pylist()]]
    return map_text(docs, text, keep, "simhash long", make)


# -- Golay code -----------------------------------------------------------------------------------

def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << (bit - 11)
    return word


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of all 12-bit heads, and the at most three wrong bits that each remainder stands for."""
    heads = np.array([_remainder(h << 11) for h in range(4096)], np.int64)
    errors = np.zeros(2048, np.int64)
    for n in (1, 2, 3):
        for bits in combinations(range(23), n):
            word = sum(1 << b for b in bits)
            errors[_remainder(word)] = word
    return heads, errors


def codeword(segments: np.ndarray) -> np.ndarray:
    """The 12-bit number of the codeword within three bits of each segment."""
    heads, errors = _tables()
    return (segments ^ errors[heads[segments >> 11] ^ (segments & 2047)]) >> 11


def codewords_around(segments: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Codeword numbers of all segments within one bit of each, and which of them come for the first time."""
    flips = np.concatenate([[0], 1 << np.arange(bits)])
    found = np.sort(codeword(segments[:, None] ^ flips), axis=1)
    return found, np.concatenate([np.ones((len(found), 1), bool), found[:, 1:] != found[:, :-1]], axis=1)


def search_keys(prints: np.ndarray, around: bool) -> tuple[np.ndarray, np.ndarray]:
    """Search keys of fingerprints (row numbers, keys) for one side of the join."""
    parts = [(prints.view(np.uint64) >> np.uint64(at)).astype(np.int64) & ((1 << n) - 1) for at, n in _SEGMENTS]
    own = [codeword(p)[:, None] for p in parts]
    one = np.ones_like(own[0], bool)
    near = [codewords_around(p, n) for p, (_, n) in zip(parts, _SEGMENTS)]
    rows, keys = [], []

    def add(family: int, values: np.ndarray, valid: np.ndarray) -> None:
        where = np.nonzero(valid)
        rows.append(where[0])
        keys.append(values[where] | family << 40)

    for family, (equal, close) in enumerate(permutations(range(3), 2)):
        codes, valid = near[close] if around else (own[close], one)
        add(family, parts[equal][:, None] << 12 | codes, valid)
    if around:
        (a, ok_a), (b, ok_b) = near[0], near[1]
        pairs = (a[:, :, None] << 24 | b[:, None, :] << 12).reshape(len(a), -1)
        add(6, pairs | own[2], (ok_a[:, :, None] & ok_b[:, None, :]).reshape(len(a), -1))
    else:
        add(6, own[0] << 24 | own[1] << 12 | near[2][0], near[2][1])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(prints: DataFrame, around: bool) -> DataFrame:
    """(key, id, simhash) for one side of the join; ``prints`` has one row per fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                ids, values = (c.to_numpy() for c in batch.slice(at, 1000).columns)
                rows, keys = search_keys(values, around)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(ids[rows]), pa.array(values[rows])], names=["key", "id", "simhash"]
                )

    return prints.select("id", "simhash").mapInArrow(run, "key long, id long, simhash long")


# -- links and groups -----------------------------------------------------------------------------

def near_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs (a, b) of ids whose fingerprints differ in at most ``distance`` bits (three or fewer).

    ``prints`` has one row (id, simhash) per distinct fingerprint, so copies
    never multiply. A pair can come once per key on which it meets.

    Spark judges the keys by the far smaller table they are made from and
    would broadcast millions of them, so a merge join is asked for.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the search keys cover distances of zero to three bits")
    own = _keyed(prints, False).alias("x")
    around = _keyed(prints, True).alias("y")
    close = F.expr(f"x.key = y.key AND x.simhash < y.simhash AND bit_count(x.simhash ^ y.simhash) <= {distance}")
    return own.join(around.hint("merge"), close).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def near_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE
) -> DataFrame:
    """Per document its ``simhash`` and ``component_id``, the smallest document id it is linked to.

    Texts without words, NULL included, have fingerprint zero and are linked like any others.
    """
    prints = written(fingerprints(docs, [key], text, shingle), "fingerprints")
    nodes = written(prints.groupBy("simhash").agg(F.min(key).alias("id")), "fingerprint-nodes")
    linked = components(near_links(nodes, distance))
    grouped = nodes.join(linked, "id", "left").select("simhash", F.coalesce("component", "id").alias("component_id"))
    return prints.join(grouped, "simhash").select(key, "simhash", "component_id")


def keep_one(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE
) -> DataFrame:
    """One document of each group of near-duplicates, with its own columns.

    The smallest id stays. Of rows that repeat an id, one stays at most.
    """
    groups = written(near_groups(docs, key, text, shingle, distance), "near-groups")
    ids = groups.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.bool_or(F.col(key) == F.col("component_id")).alias("first"))
    single = docs.join(ids.where("n > 1 OR NOT first").select(key), key, "left_anti")
    repeated = docs.join(ids.where("n > 1 AND first").select(key), key, "left_semi").dropDuplicates([key])
    return single.select(docs.columns).unionByName(repeated.select(docs.columns))


def simhash_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return near_groups(read_table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"
    )
