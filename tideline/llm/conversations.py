"""The tree of all conversations that begin alike: what they share, and how many tokens sharing would save.

Distinct conversations are sorted by their turns and cut into shards of neighbours.  Each task packs its shards into
double-array tries and walks them for the nodes.  Neighbouring shards have some upper nodes in common; only those are
merged through a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tideline.session import materialize

#: Bytes of a turn's digest; a conversation's path is the digests of its turns in a row.
DIGEST = 16
NODE = ("key binary, parent_key binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
        "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string")


class DoubleArray:
    """A trie in two arrays: state ``s`` goes on by code ``c`` to ``base[s] + c`` if ``check`` names ``s`` there.

    It is built from sequences of codes that are sorted so that equal beginnings lie together: ``codes`` in a row,
    and where each sequence starts and how long it is.  State 0 is the root.
    """

    def __init__(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.base = np.zeros(len(codes) + 1, np.int64)
        self.check = np.full(len(codes) + 1, -1, np.int64)
        self.check[0] = 0
        self._low = 1  # no state below is free
        at, states, depth = np.flatnonzero(lengths > 0), np.zeros(int((lengths > 0).sum()), np.int64), 0
        while len(at):
            level = codes[starts[at] + depth]
            new = np.ones(len(at), bool)
            new[1:] = (states[1:] != states[:-1]) | (level[1:] != level[:-1])
            self._place(states[new], level[new])
            states = self.base[states] + level
            depth += 1
            on = lengths[at] > depth
            at, states = at[on], states[on]

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def _free(self, first: int, count: int) -> np.ndarray:
        """The next ``count`` free states from ``first`` on."""
        reach = 2 * count
        while True:
            self._grow(first + reach)
            free = np.flatnonzero(self.check[first:first + reach] < 0)
            if len(free) >= count:
                return free[:count] + first
            reach *= 2

    def _place(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Find room for the children of one level; a parent's children come in a row."""
        edges = np.flatnonzero(np.diff(parents, prepend=-1, append=-1))
        sizes = np.diff(edges)
        for a, size in zip(edges[:-1][sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            family, first = codes[a:a + size], self._low
            steps = family - family.min()
            while True:  # the first free state from which all children find theirs free
                tries = self._free(first, max(1, 4096 // size))
                self._grow(int(tries[-1] + steps.max()) + 1)
                fits = np.flatnonzero((self.check[tries[:, None] + steps] < 0).all(axis=1))
                if len(fits):
                    break
                first = int(tries[-1]) + 1
            self.base[parents[a]] = tries[fits[0]] - family.min()
            self.check[tries[fits[0]] + steps] = parents[a]
            self._low = int(self._free(self._low, 1)[0])
        alone = edges[:-1][sizes == 1]
        if len(alone):
            slots = self._free(self._low, len(alone))
            self.base[parents[alone]] = slots - codes[alone]
            self.check[slots] = parents[alone]
            self._low = int(slots[-1]) + 1

    def follow(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The states reached by one code each, -1 where there is no such child."""
        slots = self.base[states] + codes
        inside = (slots > 0) & (slots < len(self.check))
        return np.where(inside & (self.check[np.where(inside, slots, 0)] == states), slots, -1)


@dataclass
class Distinct:
    """A distinct conversation: its path, the bytes of its turns, and the conversations that equal it."""

    path: bytes
    sizes: np.ndarray
    count: int
    lowest: int
    ids: object


def distinct_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Distinct]:
    """Copies come in a row, in blocks of ascending ids; their ids go through one running checksum."""
    last = None
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("path", "sizes", "n", "lowest", "ids"))):
            path, sizes, count, lowest, ids = row
            if last is not None and last.path == path:
                last.count, last.lowest = last.count + count, min(last.lowest, lowest)
                last.ids.update(b"," + ids)
                continue
            if last is not None:
                yield last
            last = Distinct(path, np.array(sizes, np.int64), count, lowest, hashlib.sha256(ids))
    if last is not None:
        yield last


def common_turns(one: bytes | None, two: bytes | None) -> int:
    """How many turns two paths begin with in common; -1 if there is no second path."""
    if one is None or two is None:
        return -1
    size = min(len(one), len(two))
    a, b = np.frombuffer(one, np.uint8, size), np.frombuffer(two, np.uint8, size)
    differ = np.flatnonzero(a != b)
    return (int(differ[0]) if len(differ) else size) // DIGEST


def shard_nodes(shard: list[Distinct], before: int, after: int) -> pa.RecordBatch:
    """All nodes of a shard, with what this shard adds to them.

    ``before`` and ``after`` say how many turns its first and last conversation share with the shards on either side.
    Nodes on those stretches have a key.  A node counts for its parent in the first shard that holds it.
    """
    lengths = np.array([len(d.sizes) for d in shard], np.int64)
    starts = np.cumsum(lengths) - lengths
    digests = pa.Array.from_buffers(pa.binary(DIGEST), int(lengths.sum()), [None, pa.py_buffer(b"".join(d.path for d in shard))])
    codes = digests.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    trie = DoubleArray(codes, starts, lengths)

    size = len(trie.check)
    n_convs, depths, bytes_, children, leaves = (np.zeros(size, np.int64) for _ in range(5))
    lowest = np.full(size, np.iinfo(np.int64).max)
    counts, ids = np.array([d.count for d in shard]), np.array([d.lowest for d in shard])
    turn_bytes = np.concatenate([d.sizes for d in shard])
    ends, first_path, last_path = np.zeros(len(shard), np.int64), [0], [0]
    at, states, levels = np.arange(len(shard)), np.zeros(len(shard), np.int64), [np.zeros(1, np.int64)]
    n_convs[0], lowest[0] = counts.sum(), ids.min()
    while True:
        on = lengths[at] > len(levels) - 1
        ends[at[~on]] = states[~on]
        at, states = at[on], states[on]
        if not len(at):
            break
        turns = starts[at] + len(levels) - 1
        states = trie.follow(states, codes[turns])
        np.add.at(n_convs, states, counts[at])
        np.minimum.at(lowest, states, ids[at])
        depths[states], bytes_[states] = len(levels), turn_bytes[turns]
        if at[0] == 0:
            first_path.append(int(states[0]))
        if at[-1] == len(shard) - 1:
            last_path.append(int(states[-1]))
        levels.append(states[np.flatnonzero(np.diff(states, prepend=-1))])

    mine = np.ones(size, bool)
    mine[first_path[:before + 1]] = False
    saved = (n_convs - mine) * bytes_
    has_child = np.zeros(size, bool)
    has_child[trie.check[np.concatenate(levels[1:])] if len(levels) > 1 else []] = True
    has_child[last_path[-1]] |= after == lengths[-1]
    leaves[ends] = ~has_child[ends]
    for nodes in reversed(levels[1:]):
        parents = trie.check[nodes]
        np.add.at(children, parents, mine[nodes])
        np.add.at(leaves, parents, leaves[nodes])
        np.add.at(saved, parents, saved[nodes])

    keys = {}
    for path, states, depth in ((shard[0].path, first_path, before), (shard[-1].path, last_path, after)):
        digest = hashlib.md5()
        for d in range(depth + 1):
            digest.update(path[DIGEST * (d - 1):DIGEST * d] if d else b"")
            keys[states[d]] = digest.digest()
    nodes = np.concatenate(levels)
    parents, hashes = trie.check[nodes], dict(zip(ends.tolist(), (d.ids.hexdigest() for d in shard)))
    root = nodes == 0
    key = pa.array([keys.get(s) for s in nodes.tolist()], pa.binary())
    parent_key = pa.array([None if r else keys.get(p) for p, r in zip(parents.tolist(), root)], pa.binary())
    return pa.RecordBatch.from_arrays(
        [key, parent_key, pa.array(lowest[nodes]), pa.array(depths[nodes]), pa.array(lowest[parents], mask=root),
         *(pa.array(x[nodes]) for x in (n_convs, children, leaves, saved)),
         pa.array([hashes.get(s) for s in nodes.tolist()], pa.string())], [c.split()[0] for c in NODE.split(", ")])


def sorted_conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Distinct conversations in the order of their paths; copies are counted per range of ``conv_id`` first.

    Texts stay where they are: only digests and sizes of turns travel.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("bigint").alias("size"))
                        .alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.array_sort(F.collect_list("turn"))
    whole = (rows.where(F.col("conv_id").isNotNull()).repartitionByRange("conv_id").groupBy("conv_id")
             .agg(ordered.alias("turns")).withColumn("block", F.spark_partition_id())
             .select("conv_id", "block", F.unhex(F.array_join("turns.digest", "")).alias("path"),
                     F.col("turns.size").alias("sizes")))
    copies = whole.groupBy("path", "block").agg(
        F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("lowest"),
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").cast("binary").alias("ids"))
    shards = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(copies.repartitionByRange(shards, "path").sortWithinPartitions("path", "block")
                       .withColumn("shard", F.spark_partition_id()))


@F.arrow_udf(IntegerType())
def _common(one: pa.Array, two: pa.Array) -> pa.Array:
    return pa.array([common_turns(a, b) for a, b in zip(one.to_pylist(), two.to_pylist())], pa.int32())


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, most_turns: int = 1_000_000) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (depth 0) to whole conversations.

    ``turns`` has ``conv_id, turn, role, text``; a conversation's turns are ordered by ``turn``, null first, and ties
    by a digest of role and text.  Null roles and texts count as empty.  ``conversations`` may name further
    ``conv_id`` values that have no turns.  Rows without ``conv_id`` are left out; an empty table gives no rows.

    ``conv_id`` is the smallest conversation that begins so, ``parent_conv_id`` that of the beginning one turn shorter,
    ``n_convs`` how many begin so, ``n_children`` how many different turns follow, ``n_leaves`` how many endings lie
    below that nothing follows.  ``saved_tokens`` adds up, over the beginnings below and this one, the bytes of the last
    turn for every conversation but one; ``ends_sha256`` is a checksum of the conversations that end here.
    A task holds about ``most_turns`` turns at a time.
    """
    placed = sorted_conversations(turns, conversations)
    limits = placed.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    found = limits.select("shard", _common("first", F.lag("last").over(Window.orderBy("shard"))).alias("common")).collect()
    common = {r["shard"]: r["common"] for r in sorted(found)}
    after_shard = dict(zip(common, [*list(common.values())[1:], -1]))

    def tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from itertools import chain

        first = next(batches, None)
        if first is None or not first.num_rows:
            return
        number = first["shard"][0].as_py()
        shard, held, before = [], 0, common[number]
        for conversation in distinct_conversations(chain([first], batches)):
            if held > most_turns:
                after = common_turns(shard[-1].path, conversation.path)
                yield shard_nodes(shard, before, after)
                shard, held, before = [], 0, after
            shard.append(conversation)
            held += len(conversation.sizes) + 1
        yield shard_nodes(shard, before, after_shard[number])

    nodes = materialize(placed.mapInArrow(tries, NODE))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where("key IS NOT NULL").groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.min("parent_conv_id").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    whole = nodes.where("key IS NULL").unionByName(merged)
    upper = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = whole.where("parent_key IS NOT NULL").drop("parent_conv_id").join(upper, "parent_key")
    return whole.where("parent_key IS NULL").unionByName(below).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
