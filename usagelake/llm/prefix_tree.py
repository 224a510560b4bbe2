"""A tree of shared conversation beginnings, to see what a prompt cache saves.

Every distinct turn gets an integer, and a conversation is the sequence of its
turns' integers, big-endian, eight bytes each. Sorted sequences are dealt into
ranges, and each task builds an adaptive radix tree over its range: inner nodes
grow with their number of children, and paths without branches are one node.
Only depths at which a turn ends become nodes of the result.

A node may reach over the borders of ranges. All its figures are sums or minima,
so the parts are added up afterwards; a task sees its neighbours' nearest
sequences and so knows which nodes these are and where each one begins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelake.llm.mixing import word_count
from usagelake.llm.naming import Keys, hash_keys, value_names
from usagelake.llm.staging import stage

WIDTH = 8

#: Turns whose tree one task builds at a time, on average.
RANGE_TURNS = 100_000

#: Ids of conversations are joined to text in groups of so many consecutive numbers.
ID_GROUP = 4096

NOTHING = hashlib.sha256().hexdigest()


# --------------------------------------------------------------- radix tree

class Node:
    """A node below a path of bytes. ``end`` is what ends exactly here.

    Children are kept in one of three layouts: up to 16 in a list beside their
    bytes, up to 48 in a list with an index of 256 places, and else in 256
    places of their own."""

    __slots__ = ("path", "end", "index", "places")

    def __init__(self, path: bytes, end: object = None):
        self.path, self.end = path, end
        self.index: bytearray | None = bytearray()
        self.places: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.index is None:
            return self.places[byte]
        at = self.index.find(byte) if len(self.index) <= 16 else self.index[byte] - 1
        return self.places[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Add a child, or replace the one at this byte."""
        if self.index is None:
            self.places[byte] = node
            return
        at = self.index.find(byte) if len(self.index) <= 16 else self.index[byte] - 1
        if at >= 0:
            self.places[at] = node
            return
        if len(self.places) == 16:
            wide = bytearray(256)
            for i, b in enumerate(self.index):
                wide[b] = i + 1
            self.index = wide
        elif len(self.places) == 48:
            places: list[Node | None] = [None] * 256
            for b, i in enumerate(self.index):
                if i:
                    places[b] = self.places[i - 1]
            places[byte] = node
            self.index, self.places = None, places
            return
        self.places.append(node)
        if len(self.index) == 256:
            self.index[byte] = len(self.places)
        else:
            self.index.append(byte)

    def children(self) -> list[Node]:
        """The children by byte."""
        if self.index is None:
            return [n for n in self.places if n]
        if len(self.index) <= 16:
            return [self.places[i] for i in sorted(range(len(self.index)), key=self.index.__getitem__)]
        return [self.places[i - 1] for i in self.index if i]


def insert(root: Node, key: bytes, end: object) -> None:
    """Add a key that the tree does not hold yet. The root's path is empty."""
    node, at = root, 0
    while at < len(key):
        below = node.child(key[at])
        if below is None:
            node.put(key[at], Node(key[at:], end))
            return
        path, rest = below.path, key[at:at + len(below.path)]
        if path != rest:
            same = next((i for i, (a, b) in enumerate(zip(path, rest)) if a != b), len(rest))
            fork = Node(path[:same])
            node.put(key[at], fork)
            below.path = path[same:]
            fork.put(path[same], below)
            below = fork
        node, at = below, at + len(below.path)
    node.end = end


# ------------------------------------------------------ nodes of one range

def _shared(a: list[int], b: list[int] | None) -> int:
    """How many turns two sequences share at the start; -1 without a second."""
    if b is None:
        return -1
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _walk(root: Node, words: dict[bytes, int]) -> dict[str, list]:
    """All turn-aligned nodes, parents first and in key order."""
    out: dict[str, list] = {c: [] for c in ("parent", "depth", "words", "end")}
    stack = [(root, -1, b"")]
    while stack:
        node, above, begun = stack.pop()
        data = begun + node.path
        steps = [data[i:i + WIDTH] for i in range(0, len(data) - WIDTH + 1, WIDTH)]
        for step in steps if node is not root else [None]:
            out["parent"].append(above)
            out["depth"].append(out["depth"][above] + 1 if step else 0)
            out["words"].append(words[step] if step else 0)
            out["end"].append(None)
            above = len(out["parent"]) - 1
        if node.end is not None:
            out["end"][above] = node.end
        begun = data[len(steps) * WIDTH:]
        stack += [(child, above, begun) for child in reversed(node.children())]
    return out


def _range_nodes(rows: pa.Table) -> pa.Table:
    """The nodes of one range of sequences. ``path`` names those that reach
    over its borders, ``parent_path`` those whose parent does."""
    rows = sorted(rows.to_pylist(), key=lambda r: r["ids"])
    own = [r for r in rows if r["side"] == 0]
    before, after = (next((r["ids"] for r in rows if r["side"] == side), None) for side in (-1, 1))
    root, words = Node(b""), {}
    for r in own:
        steps = [i.to_bytes(WIDTH, "big") for i in r["ids"]]
        words.update(zip(steps, r["words"]))
        insert(root, b"".join(steps), (r["n"], r["first"], r["ends_sha256"]))
    found = _walk(root, words)
    size, depth, parent = len(found["parent"]), found["depth"], found["parent"]

    # The first and the last path of the range are those that neighbours may share.
    first_at: dict[int, int] = {}
    last_at: dict[int, int] = {}
    for i, d in enumerate(depth):
        first_at.setdefault(d, i)
        last_at[d] = i
    path: list[bytes | None] = [None] * size
    inner = [False] * size
    for i in parent[1:]:
        inner[i] = True
    continued = {first_at[d] for d in range(_shared(own[0]["ids"], before) + 1)}
    for ids, other, at in ((own[0]["ids"], before, first_at), (own[-1]["ids"], after, last_at)):
        name = hashlib.sha256()
        for d in range(_shared(ids, other) + 1):
            if d:
                name.update(ids[d - 1].to_bytes(WIDTH, "big"))
            path[at[d]] = name.digest()
            inner[at[d]] |= other is after

    n, first = [0] * size, [None] * size
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for i in reversed(range(size)):
        if found["end"][i]:
            members, smallest, _ = found["end"][i]
            n[i] += members
            first[i] = smallest if first[i] is None else min(first[i], smallest)
        new = i not in continued
        leaves[i] += not inner[i]
        saved[i] += (n[i] - new) * found["words"][i]
        up = parent[i]
        if up >= 0:
            n[up] += n[i]
            first[up] = first[i] if first[up] is None else min(first[up], first[i])
            children[up] += new
            leaves[up] += leaves[i]
            saved[up] += saved[i]
    return pa.table({
        "path": pa.array(path, pa.binary()), "parent_path": pa.array([path[p] if p >= 0 else None for p in parent], pa.binary()),
        "conv_id": pa.array(first, pa.int64()), "depth": pa.array(depth, pa.int64()),
        "parent_conv_id": pa.array([first[p] if p >= 0 else None for p in parent], pa.int64()),
        "n_convs": pa.array(n, pa.int64()), "n_children": pa.array(children, pa.int64()), "n_leaves": pa.array(leaves, pa.int64()),
        "saved_tokens": pa.array(saved, pa.int64()), "ends_sha256": pa.array([e and e[2] for e in found["end"]], pa.string())})


NODES = ("path binary, parent_path binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string")


# ------------------------------------------------------------ whole tables

def turn_sequences(conversations: DataFrame, keys: Keys = hash_keys) -> DataFrame:
    """``conv_id``, ``ids`` and ``words``: for each conversation the names of
    its turns and their numbers of words."""
    turn = F.struct(F.coalesce("turn.role", F.lit("")).alias("role"), F.coalesce("turn.text", F.lit("")).alias("text"))
    turns = conversations.select("conv_id", F.posexplode("turns").alias("at", "turn")).select("conv_id", "at", turn.alias("value"))
    for seed in count():
        names = value_names(turns, seed, keys, words=word_count(F.col("value.text")))
        if names is not None:
            break
    named = turns.select("conv_id", "at", keys(F.col("value"), seed).alias("key")).select("conv_id", "at", "key.*").join(names, ["k1", "k2"])
    step = F.array_sort(F.collect_list(F.struct("at", "name", "words")))
    found = named.groupBy("conv_id").agg(step.alias("steps"))
    steps = F.coalesce("steps", F.array().cast("array<struct<at:int,name:bigint,words:bigint>>"))
    return (conversations.select("conv_id").join(found, "conv_id", "left")
            .select("conv_id", steps["name"].alias("ids"), steps["words"].alias("words")))


def _distinct_sequences(sequences: DataFrame) -> DataFrame:
    """Each distinct sequence with its number of conversations, the smallest
    and a checksum of all their ids in order.

    Ids are joined to text in groups first, so that a conversation with very
    many copies reaches the last step as few rows, which pass one by one."""
    group = F.floor(F.col("conv_id") / ID_GROUP)
    groups = (sequences.groupBy("ids", "words", group.alias("group"))
              .agg(F.count("*").alias("n"), F.min("conv_id").alias("first"),
                   F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("text")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pylist(done, pa.schema([("ids", pa.list_(pa.int64())), ("words", pa.list_(pa.int64())),
                                                              ("n", pa.int64()), ("first", pa.int64()), ("ends_sha256", pa.string())]))
            done.clear()
            return out

        for batch in batches:
            for row in batch.to_pylist():
                if current is None or row["ids"] != current["ids"]:
                    if current is not None:
                        done.append(current | {"ends_sha256": text.hexdigest()})
                    current, text = {c: row[c] for c in ("ids", "words", "first")} | {"n": 0}, hashlib.sha256()
                else:
                    text.update(b",")
                text.update(row["text"].encode())
                current["n"] += row["n"]
            yield flush()
        if current is not None:
            done.append(current | {"ends_sha256": text.hexdigest()})
            yield flush()

    return (groups.repartition("ids").sortWithinPartitions("ids", "group")
            .mapInArrow(digest, "ids array<long>, words array<long>, n long, first long, ends_sha256 string"))


def prefix_tree(conversations: DataFrame, range_turns: int = RANGE_TURNS, keys: Keys = hash_keys) -> DataFrame:
    """The nodes of the tree of all conversations.

    Needs ``conv_id`` (long, one row each) and ``turns``, an array of (role,
    text) in order; NULL roles and texts count as empty, NULL turns as none. A
    node is a distinct sequence of the first turns of some conversation; the
    root is the empty one. Returns for each node ``conv_id`` (the smallest
    that begins so), ``depth``, ``parent_conv_id`` (NULL for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes at or below it),
    ``saved_tokens`` (words of turns at or below it that need not be read again
    when each node is read once) and ``ends_sha256``, a checksum of the ids of
    conversations that end there. Without conversations there are no nodes.
    """
    # Stored first: they are read several times, and gathering them from single turns shuffles all texts.
    own = stage(conversations.select("conv_id", "turns").filter("conv_id is not null"), "conversations")
    sequences = stage(turn_sequences(own, keys), "turn-sequences")
    distinct = stage(_distinct_sequences(sequences), "distinct-sequences")
    turns = distinct.agg(F.sum(F.size("ids") + 1)).first()[0] or 0
    ranged = stage(distinct.repartitionByRange(turns // range_turns + 1, "ids").withColumn("range", F.spark_partition_id()), "sequence-ranges")

    # One row per range: what the neighbours' nearest sequences are.
    in_order = Window.orderBy("range")
    borders = (ranged.groupBy("range").agg(F.min("ids").alias("low"), F.max("ids").alias("high"))
               .select("range", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after")))
    sides = borders.select("range", F.explode(F.array(F.struct(F.lit(-1).alias("side"), F.col("before").alias("ids")),
                                                      F.struct(F.lit(1).alias("side"), F.col("after").alias("ids")))).alias("x"))
    neighbours = sides.select("range", "x.*").filter("ids is not null")
    rows = ranged.withColumn("side", F.lit(0)).unionByName(neighbours, allowMissingColumns=True)
    nodes = stage(rows.groupBy("range").applyInArrow(_range_nodes, NODES), "range-nodes")

    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    columns = ["conv_id", "depth", "parent_conv_id", *figures, "ends_sha256"]
    across = stage(nodes.filter("path is not null").groupBy("path")
                   .agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.max("parent_path").alias("parent_path"),
                        *[F.sum(c).alias(c) for c in figures], F.max("ends_sha256").alias("ends_sha256")), "shared-nodes")
    inside = nodes.filter("path is null")
    parents = across.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    below = (inside.drop("path", "parent_conv_id").unionByName(across.drop("path")).filter("parent_path is not null")
             .join(parents, "parent_path").select(*columns))
    top = across.filter("parent_path is null").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns)
    return (inside.filter("parent_path is null").select(*columns).unionByName(below).unionByName(top)
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING))))


def gathered_turns(turns: DataFrame) -> DataFrame:
    """Rows of single turns (``conv_id``, ``turn``, ``role``, ``text``) as one
    row per conversation, by turn (NULL first), then role and text."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
