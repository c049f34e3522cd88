"""Merge conversations that begin alike into a prefix trie with subtree totals.

Texts become digests where they are read; chained along a conversation they name its
prefixes, which are the nodes of the trie.  Totals then flow from the leaves to the root
by *time-forward processing*: each task sorts its nodes by falling depth and passes a
node's totals on through a priority queue that spills to disk, from which the parent
takes them when its turn comes.  What is left in a task's queue at the end are the totals
of subtrees whose parents lie in other tasks; they go to all nodes above at once.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import pickle
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navpanel.llm.shared import stored

#: Nodes down to this depth name a branch, which stays in one task if it is not too large.
BRANCH_DEPTH = 3
#: A branch with more than one in so many nodes is dealt to several tasks.
BRANCHES = 1000
#: Messages that a priority queue keeps in memory.
IN_MEMORY = 200_000
#: Conversation ids that are hashed as one piece.
PIECE = 4096

ROOT = hashlib.blake2b(b"", digest_size=16).digest()


class SpillingQueue:
    """A priority queue of tuples, least first, whose memory is bounded.

    Beyond ``in_memory`` items the later half goes to a sorted run on disk.  The runs are
    scratch files without a name, in the folders that Spark gives its workers; only the
    task that writes them reads them, and they vanish with it.
    """

    def __init__(self, in_memory: int = IN_MEMORY):
        self.in_memory, self.heap = in_memory, []
        self.runs: list[tuple[tuple, int, Iterator[tuple]]] = []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.in_memory:
            self.heap.sort()
            half = len(self.heap) // 2
            run = self._spilled(self.heap[half:])
            del self.heap[half:]
            heapq.heappush(self.runs, (next(run), len(self.runs), run))

    @staticmethod
    def _spilled(items: list[tuple]) -> Iterator[tuple]:
        folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        file = tempfile.TemporaryFile(dir=folder if os.path.isdir(folder) else None)
        for i in range(0, len(items), 1024):
            pickle.dump(items[i : i + 1024], file)
        file.seek(0)

        def read() -> Iterator[tuple]:
            with file:
                for _ in range(0, count, 1024):
                    yield from pickle.load(file)

        count = len(items)
        return read()

    def first(self) -> tuple | None:
        """The least item, which stays in the queue; null when the queue is empty."""
        heads = [self.heap[0]] if self.heap else []
        if self.runs:
            heads.append(self.runs[0][0])
        return min(heads, default=None)

    def pop(self) -> tuple:
        if self.heap and (not self.runs or self.heap[0] <= self.runs[0][0]):
            return heapq.heappop(self.heap)
        item, number, run = self.runs[0]
        following = next(run, None)
        if following is None:
            heapq.heappop(self.runs)
        else:
            heapq.heapreplace(self.runs, (following, number, run))
        return item


@dataclass
class PrefixTrie:
    #: One row per node: ``conv_id`` (least member), ``depth``, ``parent_conv_id``,
    #: ``n_convs``, ``n_children``, ``n_leaves``, ``saved_bytes`` and its key ``node``.
    nodes: DataFrame
    #: Where each conversation ends: ``node`` and ``conv_id``.
    ends: DataFrame


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """All prefixes of every conversation, the empty one included."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    said = F.unhex(F.md5(F.concat(F.octet_length(text("role")).cast("string"), F.lit(":"), text("role"), text("text")).cast("binary")))
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.lit(False).alias("opens"), F.col("turn"), text("role").alias("role"), said.alias("said"),
        F.octet_length(text("text")).cast("long").alias("n_bytes"))
    opening = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    opening = opening.select(
        "conv_id", F.lit(True).alias("opens"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit(None).cast("string").alias("role"),
        F.lit(None).cast("binary").alias("said"), F.lit(0).cast("long").alias("n_bytes"))
    ordered = turns.unionByName(opening).repartition("conv_id").sortWithinPartitions("conv_id", F.desc("opens"), "turn", "role", "said")

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "depth", "node", "parent", "branch", "n_bytes", "last"]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
        held = None
        for batch in batches:
            rows = []
            for conv, opens, said, n_bytes in zip(*(batch[c].to_pylist() for c in ("conv_id", "opens", "said", "n_bytes"))):
                if held is not None:
                    rows.append((*held, held[0] != conv))
                if opens:
                    held = (conv, 0, ROOT, None, ROOT, 0)
                else:
                    _, depth, parent, _, branch, _ = held
                    node = hashlib.blake2b(parent + said, digest_size=16).digest()
                    held = (conv, depth + 1, node, parent, node if depth < BRANCH_DEPTH else branch, n_bytes)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        if held is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip((*held, True), kinds)], names)

    return ordered.mapInArrow(follow, "conv_id long, depth long, node binary, parent binary, branch binary, n_bytes long, last boolean")


def _within_tasks(nodes: DataFrame) -> DataFrame:
    """Subtree totals as far as each task can tell, and what it owes to nodes elsewhere.

    A row with ``owed`` is for the node named and all nodes above it.
    """
    large = nodes.groupBy("branch").agg(F.count(F.lit(1)).alias("size"))
    total = nodes.count()
    large = large.where(F.col("size") * BRANCHES > total)  # fewer than BRANCHES rows
    part = F.pmod(F.xxhash64("conv_id"), F.ceil(F.col("size") * BRANCHES / max(total, 1)))
    dealt = nodes.join(F.broadcast(large), "branch", "left").withColumn("part", F.coalesce(part, F.lit(0)))
    ordered = dealt.repartition("branch", "part").sortWithinPartitions(F.desc("depth"), "node")
    names = ["node", "owed", "conv_id", "depth", "n_children", "n_leaves", "saved_bytes"]
    kinds = [pa.binary(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]

    def pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue()

        def taken(until: tuple[int, bytes] | None) -> Iterator[tuple]:
            """Totals for absent nodes that come before ``until``, one row for each."""
            while (head := queue.first()) is not None and (until is None or head[:2] < until):
                yield (head[1], True, head[2], -head[0], *received(head[:2]))

        def received(place: tuple[int, bytes]) -> tuple[int, int, int]:
            children = leaves = saved = 0
            while (head := queue.first()) is not None and head[:2] == place:
                _, _, _, some_leaves, some_saved = queue.pop()
                children, leaves, saved = children + 1, leaves + some_leaves, saved + some_saved
            return children, leaves, saved

        def rows() -> Iterator[tuple]:
            for batch in batches:
                columns = (batch[c].to_pylist() for c in ("node", "parent", "conv_id", "depth", "n_convs", "n_bytes", "childless"))
                for node, parent, conv, depth, n_convs, n_bytes, childless in zip(*columns):
                    place = (-depth, node)
                    yield from taken(place)
                    children, leaves, saved = received(place)
                    leaves, saved = leaves + childless, saved + (n_convs - 1) * n_bytes
                    yield node, False, conv, depth, children, leaves, saved
                    if parent is not None:
                        queue.push((1 - depth, parent, conv, leaves, saved))
            yield from taken(None)

        every = rows()
        while some := list(islice(every, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some), kinds)], names)

    return ordered.mapInArrow(pass_up, "node binary, owed boolean, conv_id long, depth long, n_children long, n_leaves long, saved_bytes long")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all conversations, by (role, text) of their turns in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` names
    conversations by ``conv_id`` that may have no turns at all.  Null turns come first,
    equal ones are ordered by role and a digest of the text, and a null role or text counts
    as empty.  Rows without a conv_id are left out, and other columns are ignored.

    The root (depth 0) has every conversation.  ``n_leaves`` counts the childless nodes of
    a node's subtree, itself included, and ``saved_bytes`` what sharing saves there: for
    each node the bytes of its last text, once for every conversation but one.  Without
    conversations there are no nodes.
    """
    named = turns.select("conv_id")
    prefixes = stored(_prefixes(turns, named if conversations is None else named.unionByName(conversations.select("conv_id"))), "prefixes")
    nodes = prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.min("branch").alias("branch"), F.min("n_bytes").alias("n_bytes"), F.min("last").cast("int").alias("childless"))
    nodes = stored(nodes, "trie-nodes")  # a node has no children exactly if all its conversations end there
    totals = stored(_within_tasks(nodes), "totals-within-tasks")

    owed = totals.where("owed").select(F.col("conv_id"), F.col("depth").alias("down_to"), "n_children", "n_leaves", "saved_bytes")
    above = prefixes.select("conv_id", "depth", "node").join(owed, "conv_id").where("depth <= down_to").select(
        "node", F.when(F.col("depth") == F.col("down_to"), F.col("n_children")).otherwise(0).alias("n_children"), "n_leaves", "saved_bytes")
    sums = [F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_bytes")]
    totals = totals.where("not owed").select(*above.columns).unionByName(above).groupBy("node").agg(*sums)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.select("node", "conv_id", "depth", "parent", "n_convs").join(totals, "node").join(parents, "parent", "left")
    return PrefixTrie(
        nodes.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"),
        prefixes.where("last").select("node", "conv_id"))


def id_list_digests(members: DataFrame, key: str, value: str) -> DataFrame:
    """SHA-256 of each key's values in ascending order, in decimal and joined by commas.

    Tasks first join the values of their range to pieces of text, so that even a key with
    very many values is hashed from few rows, one piece at a time.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, values = None, []

        def piece() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([group], pa.binary()), pa.array([values[0]], pa.int64()), pa.array([",".join(map(str, values))])], [key, "first", "piece"])

        for batch in batches:
            for of, number in zip(batch[key].to_pylist(), batch[value].to_pylist()):
                if values and (of != group or len(values) == PIECE):
                    yield piece()
                    values = []
                group = of
                values.append(number)
        if values:
            yield piece()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, state = None, None
        for batch in batches:
            done = []
            for of, text in zip(batch[key].to_pylist(), batch["piece"].to_pylist()):
                if of == group:
                    state.update(b",")
                else:
                    if state is not None:
                        done.append((group, state.hexdigest()))
                    group, state = of, hashlib.sha256()
                state.update(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], [key, "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([group], pa.binary()), pa.array([state.hexdigest()])], [key, "sha256"])

    ranges = members.select(key, value).repartitionByRange(key, value).sortWithinPartitions(key, value)
    pieces = ranges.mapInArrow(join, f"{key} binary, first long, piece string")
    return pieces.repartition(key).sortWithinPartitions(key, "first").mapInArrow(digest, f"{key} binary, sha256 string")

