"""The trie of all conversation prefixes, with the totals of every subtree.

Conversations with the same turns are merged first. Their paths are then
sorted over all tasks, and each task peels its stretch from the deepest turn
upwards: a node that no later path continues is finished, its last turn is
stripped, and its totals join the conversations that end at the node above.
So nodes are found and summed in one pass that holds only the open path.
Nodes that may go on in another task are finished together at the end; there
are at most a few paths of them per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.common import written

#: Finished children that wait in memory for the smallest member of the node above.
WAITING = 50_000

_TOTALS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
_SCHEMA = (
    ", ".join(f"{c} long" for c in _TOTALS) + ", ends_sha256 string, words long, key binary, parent binary, shared boolean"
)
_NAMES = [field.split()[0] for field in _SCHEMA.split(", ")]
_ROWS = 5000
_NO_END = hashlib.sha256(b"").hexdigest()


def count_words(text: Column) -> Column:
    """Number of runs of anything but ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


# -- conversations as paths -----------------------------------------------------------------------

def _paths(messages: DataFrame, everyone: DataFrame | None, conversation: str, turn: str, speaker: str, text: str) -> DataFrame:
    """One row per conversation: id, path (a digest of speaker and text per turn) and the words of each turn."""
    said, by = F.coalesce(F.col(text).cast("string"), F.lit("")), F.coalesce(F.col(speaker).cast("string"), F.lit(""))
    turns = messages.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("id"),
        F.struct(
            F.col(turn).alias("turn"),
            F.unhex(F.md5(F.concat(F.length(by).cast("string"), F.lit(":"), by, said))).alias("step"),
            count_words(said).alias("words"),
        ).alias("t"),
    )
    if everyone is not None:
        ids = everyone.where(F.col(conversation).isNotNull()).select(F.col(conversation).cast("long").alias("id"))
        turns = turns.unionByName(ids, allowMissingColumns=True)
    ordered = turns.groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("t"))  # collect_list skips the missing turn
    return ordered.select("id", F.col("t.step").alias("path"), F.col("t.words").alias("words"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal ``path_id`` in sorted rows as (path_id, first id, ids joined by commas)."""
    for batch in batches:
        runs: list[list] = []
        for path_id, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if not runs or runs[-1][0] != path_id:
                runs.append([path_id, conv_id, []])
            runs[-1][2].append(str(conv_id))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in runs], pa.binary()), pa.array([r[1] for r in runs], pa.int64()),
             pa.array([",".join(r[2]) for r in runs], pa.string())], names=["path_id", "first", "ids"],
        )


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each path's joined ids, read piece by piece in order."""
    current, digest, done = None, None, []

    def rows() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays(
            [pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=["path_id", "ends_sha256"]
        )
        done.clear()
        return out

    for batch in batches:
        for path_id, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if path_id == current:
                digest.update(b"," + ids.encode())
                continue
            if current is not None:
                done.append((current, digest.hexdigest()))
            current, digest = path_id, hashlib.sha256(ids.encode())
        yield rows()
    if current is not None:
        done.append((current, digest.hexdigest()))
        yield rows()


def _ends(paths: DataFrame) -> DataFrame:
    """Per distinct path, the SHA-256 of the ids of its conversations in ascending order.

    The ids are sorted and joined in many tasks. Only the hash itself, which
    has no parallel form, reads one path's joined text in one task.
    """
    order = ["path_id", "id"]
    pieces = paths.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    pieces = pieces.mapInArrow(_joined_ids, "path_id binary, first long, ids string")
    return pieces.repartition("path_id").sortWithinPartitions("path_id", "first").mapInArrow(
        _hashed_ids, "path_id binary, ends_sha256 string"
    )


# -- peeling --------------------------------------------------------------------------------------

class _Node:
    """An open node: what its finished children and the conversations that end there add up to."""

    __slots__ = ("key", "depth", "words", "shared", "first", "convs", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, key: bytes, depth: int, words: int, shared: bool):
        self.key, self.depth, self.words, self.shared = key, depth, words, shared
        self.first, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends: str | None = None
        self.waiting: list[tuple] = []

    def add_members(self, first: int | None, convs: int) -> None:
        self.convs += convs
        if first is not None and (self.first is None or first < self.first):
            self.first = first

    def finish(self) -> None:
        self.leaves = self.leaves or 1
        self.saved += (self.convs - 1) * self.words

    def add_child(self, child: _Node) -> None:
        self.add_members(child.first, child.convs)
        self.children += 1
        self.leaves += child.leaves
        self.saved += child.saved

    def row(self, parent_first: int | None, parent: bytes | None, shared: bool) -> tuple:
        return (self.first, self.depth, parent_first, self.convs, self.children, self.leaves, self.saved, self.ends, self.words,
                self.key if shared else None, parent, shared)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * len(_TOTALS) + [pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.bool_()]
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=_NAMES)


def _peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finished nodes of one sorted stretch of distinct paths, and the parts of nodes that other stretches share."""
    stack: list[_Node] = []
    before: list[bytes] | None = None
    out: list[tuple] = []

    def close() -> None:
        node = stack.pop()
        above = stack[-1] if stack else None
        if node.shared:  # so is every node above it
            out.extend((*child[:2], None, *child[3:10], node.key, False) for child in node.waiting)
            out.append(node.row(None, above.key if above else None, True))
            return
        node.finish()
        out.extend((*child[:2], node.first, *child[3:]) for child in node.waiting)
        above.add_child(node)
        above.waiting.append(node.row(None, None, False))
        if len(above.waiting) >= WAITING:
            for open_ in stack:
                open_.shared = True
            out.extend((*child[:2], None, *child[3:10], above.key, False) for child in above.waiting)
            above.waiting.clear()

    for batch in batches:
        for path, words, first, convs, ends in zip(*(c.to_pylist() for c in batch.columns)):
            if before is None:
                stack.append(_Node(b"", 0, 0, True))
            same = 0
            for a, b in zip(path, before or []):
                if a != b:
                    break
                same += 1
            while len(stack) > same + 1:
                close()
            for at in range(same, len(path)):
                key = hashlib.blake2b(stack[-1].key + path[at], digest_size=16).digest()
                stack.append(_Node(key, at + 1, words[at], before is None))  # the first path may go on from the task before
            stack[-1].add_members(first, convs)
            stack[-1].ends = ends
            before = path
            if len(out) >= _ROWS:
                yield _batch(out)
                out = []
    for node in stack:
        node.shared = True
    while stack:
        close()
    if out:
        yield _batch(out)


def _finish_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the nodes that several stretches share, again from the deepest upwards."""
    nodes: dict[bytes, _Node] = {}
    above: dict[bytes, bytes | None] = {}
    for batch in batches:
        for r in batch.to_pylist():
            node = nodes.setdefault(r["key"], _Node(r["key"], r["depth"], r["words"], True))
            above[r["key"]] = r["parent"]
            node.add_members(r["conv_id"], r["n_convs"])
            node.children += r["n_children"]
            node.leaves += r["n_leaves"]
            node.saved += r["saved_tokens"]
            node.ends = node.ends or r["ends_sha256"]
    for node in sorted(nodes.values(), key=lambda n: -n.depth):
        node.finish()
        if node.depth:
            nodes[above[node.key]].add_child(node)
    rows = [n.row(nodes[above[n.key]].first if n.depth else None, None, True) for n in nodes.values()]
    for at in range(0, len(rows), _ROWS):
        yield _batch(rows[at : at + _ROWS])


def prefix_trie(
    messages: DataFrame, everyone: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn",
    speaker: str = "role", text: str = "text",
) -> DataFrame:
    """One row per distinct conversation prefix, the empty one (depth 0) included.

    Columns: ``conv_id``, the smallest id of the node's members, which are the
    conversations that start with the prefix; ``depth`` in turns;
    ``parent_conv_id``; ``n_convs`` (members), ``n_children``; over the whole
    subtree ``n_leaves`` and ``saved_tokens``, the words that need not be read
    again when each prefix is processed once; ``ends_sha256``, the SHA-256 of
    the comma-joined ids of the members that end here.

    Messages are ordered by turn, NULL first; those of one turn keep a fixed
    order that depends on nothing but their content. Repeated messages all
    count. A NULL speaker or text is an empty one. Messages without a
    conversation id belong to none and are left out. ``everyone`` may list all
    conversation ids: those without messages are then members of the root.
    Without any conversation there is no node. One conversation's digests (40
    bytes a turn) must fit into a task's memory, its texts need not.
    """
    paths = _paths(messages, everyone, conversation, turn, speaker, text)
    paths = written(paths.withColumn("path_id", F.unhex(F.md5(F.array_join(F.transform("path", F.hex), "")))), "paths")
    distinct = paths.groupBy("path_id").agg(
        F.first("path").alias("path"), F.first("words").alias("words"), F.min("id").alias("first"), F.count(F.lit(1)).alias("n")
    )
    rows = distinct.join(_ends(paths), "path_id").select("path", "words", "first", "n", "ends_sha256")
    nodes = written(rows.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_peel, _SCHEMA), "trie-nodes")
    shared = written(nodes.where("shared").repartition(1).mapInArrow(_finish_shared, _SCHEMA), "trie-shared")
    known = nodes.where("NOT shared AND parent IS NULL").unionByName(shared)
    firsts = shared.select(F.col("key").alias("parent"), F.col("conv_id").alias("above"))
    below = nodes.where("NOT shared AND parent IS NOT NULL").join(firsts, "parent").withColumn("parent_conv_id", F.col("above"))
    return known.select(*_NAMES).unionByName(below.select(*_NAMES)).select(
        *_TOTALS, F.coalesce("ends_sha256", F.lit(_NO_END)).alias("ends_sha256")
    )
