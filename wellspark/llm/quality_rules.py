"""Quality rules as a short-circuit cascade, cheapest rejection first.

Each rule's cost and the documents it rejects are measured on a small sample.
The rules are then ordered by rejections per second of work, counting only
what the rules before them let through, and a document is dropped at the
first rule it fails. The order changes the cost, never the verdict.

A NULL text counts as an empty one and, having no words, is rejected.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.llm.common import free_name, map_text, read_table

_SPACES = b" \t\n\x0b\x0c\r"
_NOT_CHARACTER_STARTS = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_ASCII = bytes(range(128))
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_WINDOW = 5


class TextStats:
    """Measures of one text, each computed when a rule first asks for it."""

    def __init__(self, text: bytes | None):
        self.text = text or b""

    def count(self, characters: bytes) -> int:
        return len(self.text) - len(self.text.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text.translate(None, _SPACES + _NOT_CHARACTER_STARTS))

    @cached_property
    def symbols(self) -> int:
        return self.count(_SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def duplicate_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words that lie in a five-word window found at least twice in the text."""
        w = self.words
        windows = list(zip(w, w[1:], w[2:], w[3:], w[4:]))
        seen: set = set()
        again = {x for x in windows if x in seen or seen.add(x)} if len(set(windows)) < len(windows) else ()
        if not again:
            return 0
        covered = end = 0
        for i, x in enumerate(windows):
            if x in again:
                covered += i + _WINDOW - max(i, end)
                end = i + _WINDOW
        return covered


def too_short(s: TextStats) -> bool:
    return len(s.words) < 10


def repeats_itself(s: TextStats) -> bool:
    return 100 * s.repeated_words > 20 * len(s.words)


def many_symbols(s: TextStats) -> bool:
    return 10 * s.symbols > len(s.words)


def shouting(s: TextStats) -> bool:
    """Capitals outnumber all other letters, of any script; letters without case are no capitals."""
    beyond = [c for c in s.text.translate(None, _ASCII).decode("utf-8", "replace") if c.isalpha()]
    capitals = sum(map(str.isupper, beyond))
    return s.count(_UPPER) + capitals > s.count(_LOWER) + len(beyond) - capitals


def many_duplicate_lines(s: TextStats) -> bool:
    return 10 * s.duplicate_lines > 3 * len(s.lines)


def stuttering(s: TextStats) -> bool:
    """Over a fifth of the words repeat the word before them."""
    return 5 * sum(map(bytes.__eq__, s.words, s.words[1:])) > len(s.words)


def few_real_words(s: TextStats) -> bool:
    """Over three tenths of the words are punctuation only."""
    return 10 * sum(1 for w in s.words if not w.strip(_PUNCTUATION)) > 3 * len(s.words)


Rule = Callable[[TextStats], bool]
BASE_RULES: tuple[Rule, ...] = (too_short, repeats_itself)
FURTHER_RULES: tuple[Rule, ...] = (many_symbols, shouting, many_duplicate_lines, stuttering, few_real_words)


def order_by_yield(seconds: np.ndarray, rejected: np.ndarray) -> list[int]:
    """Rule numbers, most new rejections per second first.

    ``seconds`` has one cost per rule, ``rejected`` one row per sampled
    document and one column per rule. Ties keep the given order.
    """
    left, order = np.ones(len(rejected), bool), []
    while len(order) < len(seconds):
        gain = rejected[left].sum(axis=0) / np.maximum(seconds, 1e-9)
        gain[order] = -1
        order.append(int(np.argmax(gain)))
        left &= ~rejected[:, order[-1]]
    return order


def plan_cascade(
    docs: DataFrame, rules: tuple[Rule, ...], text: str = "text", sample_rows: int = 1000
) -> list[Rule]:
    """Order ``rules`` by their yield on at most ``sample_rows`` documents, measured inside a task.

    About twice as many are drawn from the whole table, so few texts move.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body in batch.column(0).cast(pa.binary()).to_pylist():
                spent, failed = [], []
                for rule in rules:
                    stats, start = TextStats(body), time.perf_counter()
                    failed.append(bool(rule(stats)))
                    spent.append(time.perf_counter() - start)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([spent], pa.list_(pa.float64())), pa.array([failed], pa.list_(pa.bool_()))],
                    names=["spent", "failed"],
                )

    share = min(1.0, 2 * sample_rows / max(1, docs.count()))
    sample = docs.select(F.col(text).cast("string")).sample(share, seed=7).limit(sample_rows)
    rows = sample.mapInArrow(measure, "spent array<double>, failed array<boolean>").collect()
    if not rows:
        return list(rules)
    order = order_by_yield(np.mean([r.spent for r in rows], axis=0), np.array([r.failed for r in rows], bool))
    return [rules[i] for i in order]


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FURTHER_RULES, text: str = "text") -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    cascade = plan_cascade(docs, rules, text)

    def judge():
        return lambda texts: [[not any(rule(s) for rule in cascade) for s in map(TextStats, texts.to_pylist())]]

    passes = free_name(docs, "_passes_rules")
    return map_text(docs, text, docs.columns, f"{passes} boolean", judge).where(passes).drop(passes)


def measure_and_judge(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the base measures, whether a base rule fails, and the verdict of the whole cascade.

    The base measures are wanted for every document; the further rules run
    only on documents that pass the base rules, until one rejects.
    """
    cascade = plan_cascade(docs, FURTHER_RULES, text)

    def judge():
        def run(texts: pa.Array) -> list:
            rows = []
            for s in map(TextStats, texts.to_pylist()):
                failed = any(rule(s) for rule in BASE_RULES)
                kept = not failed and not any(rule(s) for rule in cascade)
                rows.append((len(s.words), s.word_chars, s.symbols, s.duplicate_lines, s.repeated_words, failed, kept))
            return list(zip(*rows)) or [[]] * 7

        return run

    columns = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean"
    )
    return map_text(docs, text, [key], columns, judge)


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return measure_and_judge(read_table(spark, folder, "documents"))
