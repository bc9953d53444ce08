"""Groups spelling variants: words that differ by one inserted, deleted or replaced character.

The words seen often enough form a dictionary. Its forward and its reversed
trie number every prefix and every suffix, so a place in a word is a pair of
integers (prefix node, suffix node). Leaving out one character gives the pair
of a gap, leaving out none the pair of a seam. Words whose gaps meet differ in
that character; a word whose seam meets another's gap lacks that character.
The pairs are compared by equality only, so exactly the true neighbours meet,
and a pair has at most one word per letter of the alphabet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil, log
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.common import written
from wellspark.session import reliable_checkpoint

LEAST_LENGTH = 6
LEAST_COUNT = 5
RATIO = 5
LETTERS = "A-Za-zÀ-ÿ"

_PIECE = 1 << 20  # bytes of text looked at together
_WORDS = 200_000  # distinct words a task counts before it hands them on
_PART_BITS = 33


# -- the dictionary -------------------------------------------------------------------------------

def _pieces(text: bytes) -> Iterator[str]:
    """A text in pieces that never divide a word, with A-Z in lower case."""
    at = 0
    while at < len(text):
        end = at + _PIECE
        while end < len(text) and (text[end] | 32 in range(97, 123) or text[end] >= 128):
            end += 1
        yield text[at:end].lower().decode("utf-8", "replace")
        at = end


def count_words(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH) -> DataFrame:
    """(word, n) of all letter runs of at least ``least_length`` characters in the whole texts."""
    run_of_letters = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for whole in batch.column(0).cast(pa.binary()):
                for piece in _pieces(whole.as_py() or b""):
                    counts.update(map(itemgetter(0), run_of_letters.finditer(piece)))
                    if len(counts) >= _WORDS:
                        yield counted()
        yield counted()

    return docs.select(docs[text].cast("string")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


# -- trie nodes -----------------------------------------------------------------------------------

def number_prefixes(words: DataFrame) -> DataFrame:
    """``word``, its ``rank`` in sorted order and ``nodes``, the trie node of each of its prefixes.

    Sorted words share a node exactly as far as they begin alike, so every task
    numbers the nodes of its stretch alone. A node that two stretches share is
    a prefix of the words on both sides of their border; those few get their
    numbers (negative ones) beforehand.
    """
    ordered = reliable_checkpoint(words.select("word").repartitionByRange("word").sortWithinPartitions("word"))
    borders = ordered.groupBy(F.spark_partition_id().alias("part")).agg(F.min("word").alias("a"), F.max("word").alias("b"))
    edges = sorted(borders.collect())  # two words per task
    shared: dict[str, int] = {"": -1}
    for left, right in zip(edges, edges[1:]):
        common = commonprefix([left.b, right.a])
        for end in range(1, len(common) + 1):
            shared.setdefault(common[:end], -1 - len(shared))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << _PART_BITS
        rank, node, before, path = first, first, "", [shared[""]]
        for batch in batches:
            ranks, nodes = [], []
            texts = batch.column(0).to_pylist()
            for word in texts:
                same = len(commonprefix([before, word]))
                path = path[: same + 1]
                known = True  # a shared node lies below shared nodes only
                for end in range(same + 1, len(word) + 1):
                    number = shared.get(word[:end]) if known else None
                    known = number is not None
                    if not known:
                        number, node = node, node + 1
                    path.append(number)
                ranks.append(rank)
                nodes.append(path)
                rank, before = rank + 1, word
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ranks, pa.int64()), pa.array(nodes, pa.list_(pa.int64()))], names=["word", "rank", "nodes"]
            )

    return ordered.mapInArrow(run, "word string, rank long, nodes array<long>")


def _places(ranked: DataFrame) -> DataFrame:
    """The gaps and seams of every word as pairs of trie nodes (prefix, suffix)."""
    backward = number_prefixes(ranked.select(F.reverse("word").alias("word")))
    backward = backward.select(F.reverse("word").alias("word"), F.reverse("nodes").alias("suffixes"))
    words = ranked.withColumnRenamed("nodes", "prefixes").join(backward, "word")
    letters = words.select("rank", "n", "word", "prefixes", "suffixes", F.posexplode(F.split("word", "")).alias("at", "letter"))
    gap = letters.select(
        F.expr("prefixes[at]").alias("prefix"), F.expr("suffixes[at + 1]").alias("suffix"), "rank", "n", F.lit(True).alias("gap"),
        # Any letter of a run can go with the same result: the first one stands for it.
        (F.expr("at = 0 OR letter <> substr(word, at, 1)")).alias("shorter"),
    )
    seams = words.select("rank", "n", "prefixes", F.posexplode("suffixes").alias("at", "suffix"))
    seam = seams.select(F.expr("prefixes[at]").alias("prefix"), "suffix", "rank", "n", F.lit(False).alias("gap"), F.lit(True).alias("shorter"))
    return gap.unionByName(seam)


# -- neighbours -----------------------------------------------------------------------------------

def _near(one: Column, other: Column) -> Column:
    """Whether two members of one pair are neighbours there: replaced letters, or a letter that one of them lacks."""
    replaced = one["gap"] & other["gap"] & (one["rank"] != other["rank"])
    return replaced | ((one["gap"] != other["gap"]) & one["shorter"] & other["shorter"])


def neighbours(ranked: DataFrame) -> DataFrame:
    """Per word (by ``rank``) that has any: n_near, and the count and rank of its most frequent neighbour."""
    member = F.struct(F.col("n").alias("n"), (-F.col("rank")).alias("behind"), "rank", "gap", "shorter")
    met = _places(ranked).groupBy("prefix", "suffix").agg(F.sort_array(F.collect_list(member), asc=False).alias("members"))
    one = met.where(F.size("members") > 1).select("members", F.explode("members").alias("one"))
    others = F.filter("members", lambda other: _near(F.col("one"), other))
    found = one.select(F.col("one.rank").alias("rank"), others.alias("others")).where(F.size("others") > 0)
    best = F.col("others")[0]
    return found.groupBy("rank").agg(
        F.sum(F.size("others")).cast("long").alias("n_near"),
        F.max(F.struct(best["n"].alias("n"), best["behind"].alias("behind"))).alias("best"),
    ).select("rank", "n_near", F.col("best.n").alias("near_n"), (-F.col("best.behind")).alias("near_rank"))


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """(word, root): each word's last form, by following twice as many forms in every step."""
    reached = forms
    for _ in range(steps):
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = written(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return reached


def group_variants(
    docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, ratio: int = RATIO
) -> DataFrame:
    """One row per dictionary word with the spelling it is probably a variant of.

    Words are runs of Latin letters with A-Z in lower case; those of at least
    ``least_length`` characters and ``least_count`` occurrences count. Columns:
    ``word``, ``n`` (occurrences), ``n_near`` (words one character away),
    ``form``, the most frequent of those if it is at least ``ratio`` times as
    frequent as the word itself, else NULL, ``form_n``, and ``root``, where
    following the forms ends. Of equally frequent neighbours the first in
    code-point order counts. NULL and empty texts have no words; every row of
    the input counts, repeated ones too; other columns are not looked at.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could lead in circles")
    dictionary = written(count_words(docs, text, least_length).where(F.col("n") >= least_count), "spellings")
    ranked = written(dictionary.join(number_prefixes(dictionary), "word"), "ranked-words")
    words = written(ranked.drop("nodes").join(neighbours(ranked), "rank", "left"), "neighbours")
    chosen = words.where(F.col("near_n") >= ratio * F.col("n")).select("word", F.col("near_rank").alias("rank"), F.col("near_n").alias("form_n"))
    forms = written(chosen.join(words.select("rank", F.col("word").alias("form")), "rank").drop("rank"), "forms")
    most = forms.agg(F.max("form_n")).first()[0] or 1
    longest = max(1, ceil(log(most, ratio)))  # every form is at least ``ratio`` times as frequent
    roots = _roots(forms.select("word", F.col("form").alias("root")), longest.bit_length())
    return words.join(forms, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
