"""Exact duplicates through an extendible-hash index kept on shared files.

Texts are equal when they are identical after lower-casing A-Z only; a NULL
text counts as an empty one. Every document becomes an index entry under the
64-bit hash of its text. Buckets are ranges of leading hash bits: a bucket
with more than ``capacity`` slots is split by doubling its part of the
directory. The index is written to shared files in the order of its slots, so
a bucket with many copies can span several files. Slots that hold several
documents are chains; their texts are read again and grouped by hash and whole
text, so a hash collision never merges different texts.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.llm.common import read_table, written

CAPACITY = 4096
_DOUBLINGS = 8


def normal_text(text: Column) -> Column:
    """The text with A-Z in lower case and every other character unchanged."""
    whole = F.coalesce(text.cast("string"), F.lit(""))
    plain = F.char_length(whole) == F.octet_length(whole)
    return F.when(plain, F.lower(whole)).otherwise(
        F.translate(whole, string.ascii_uppercase, string.ascii_lowercase)
    )


def _leading(bits: int | Column) -> Column:
    """The first ``bits`` bits of the hash, which number the buckets of that depth."""
    if isinstance(bits, int):
        return F.shiftrightunsigned("slot", 64 - bits) if bits else F.lit(0).cast("long")
    return F.expr("shiftrightunsigned(slot, 64 - depth)")


def directory(slots: DataFrame, capacity: int = CAPACITY) -> tuple[DataFrame, int]:
    """Local depth of each directory entry, and the number of bits that address one.

    ``slots`` has one row per distinct hash. The directory starts with enough
    entries for an even load. While a bucket holds more than ``capacity``
    slots, its part of the directory doubles, up to ``_DOUBLINGS`` times;
    hashes are spread evenly, so few buckets need more than one.
    """
    first = max(1, math.ceil(math.log2(max(1, slots.count()) / capacity)))
    last = min(62, first + _DOUBLINGS)
    left = written(slots.groupBy(_leading(last).alias("entry")).agg(F.count(F.lit(1)).alias("load")), "directory")
    done = []
    for bits in range(first, last + 1):
        bucket = F.shiftrightunsigned("entry", last - bits).alias("bucket")
        full = left.groupBy(bucket).agg(F.sum("load").alias("load")).where(F.col("load") > capacity).select("bucket")
        split = written(left.select("*", bucket).join(full, "bucket", "left_semi").select("entry", "load"), "directory")
        if bits == last or split.isEmpty():
            done.append(left.select("entry", F.lit(bits).alias("depth")))
            break
        done.append(left.join(split, "entry", "left_anti").select("entry", F.lit(bits).alias("depth")))
        left = split
    return reduce(DataFrame.unionByName, done), last


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Write the index of all documents to shared files and return it.

    Columns: depth and bucket of the slot, slot (hash), document id, SHA-256
    of the normalised text. Rows are range-partitioned and sorted by slot, so
    a reader that wants some slots skips the other files by their statistics.
    """
    texts = docs.select(docs[key].alias("id"), normal_text(docs[text]).alias("body"))
    entries = written(
        texts.select("id", F.xxhash64("body").alias("slot"), F.sha2("body", 256).alias("text_sha256")), "entries"
    )
    buckets, bits = directory(entries.select("slot").distinct(), capacity)
    placed = entries.withColumn("entry", _leading(bits)).join(buckets, "entry")
    ordered = placed.select("depth", _leading(F.col("depth")).alias("bucket"), "slot", "id", "text_sha256")
    return written(ordered.repartitionByRange("slot", "id").sortWithinPartitions("slot", "id"), "hash-index")


_SHARES = 16  # tasks among which the copies of one text are dealt before they are combined


def resolve(docs: DataFrame, index: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the id that stays for its text, the group's size, and whether it stays itself.

    The index tells which slots hold a chain of several documents, and in
    which bucket. Only their texts are compared: each task first combines its
    copies, then the owner of the bucket's range compares what is left, byte
    by byte. The largest id of equal texts stays. Rows that repeat a
    document's id with the same text all count in the size and share its
    verdict.
    """
    chained = index.groupBy("bucket", "slot").agg(F.count(F.lit(1)).alias("links")).where("links > 1")
    chained = chained.select("bucket", "slot", F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1))).alias("share"))
    texts = docs.select(docs[key].alias("id"), normal_text(docs[text]).alias("body"))
    chains = (
        texts.select("id", "body", F.xxhash64("body").alias("slot"), F.pmod(F.xxhash64("id"), F.lit(_SHARES)).cast("int").alias("share"))
        .join(chained, ["slot", "share"])
        .groupBy("bucket", "slot", "body")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("slot", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    found = index.join(chains, ["slot", "text_sha256"], "left")
    return found.select(
        F.col("id").alias(key),
        F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("keep_id", "id").eqNullSafe(F.col("id")).alias("kept"),
        "text_sha256",
    )


def exact_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which document of it stays."""
    docs = read_table(spark, folder, "documents")
    return resolve(docs, build_index(docs))
