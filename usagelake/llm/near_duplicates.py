"""Near-duplicate documents by HyperMinHash.

A document is the set of its word shingles. Each register of its signature
keeps the smallest hash of the set under one hash function, shortened to its
number of leading zeros and ten bits behind them. Documents that agree in all
registers of a band become candidates; a Jaccard estimate from the registers,
corrected for chance collisions, sorts out clear misses, and the rest are
verified on their full sets.

Groups of near copies may be large, so a band does not emit all its pairs.
Documents with equal sets are one node. In each round every node of a band is
compared with one pivot of the band, and linked nodes merge. Where a band still
holds several groups after that, registers are compared throughout the band, in
blocks. Most such texts share the band by chance and are done with; only those
that may be similar are gathered, and their full sets decide, so that no link
between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelake.llm.components import components
from usagelake.llm.staging import bound_batches, stage
from usagelake.llm.textbytes import Texts, mix, row_of, slices
from usagelake.sources.tables import read_table

#: A pair at a similarity of 0.8 shares none of 32 bands of 4 registers with a
#: probability of 5e-8.
BANDS = 32
ROWS = 4
REGISTERS = BANDS * ROWS

#: Rounds with one pivot per band before the remaining groups are compared.
PIVOT_ROUNDS = 2

#: Nodes per side that one task compares at a time in the last round.
BLOCK_NODES = 2000

#: Rows of registers that one task holds at a time, on average.
BUCKET_ROWS = 50_000

_FACTORS = np.random.default_rng(6).integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Buckets of 32,768 bits in the filter for documents with candidates (8 MB).
_FILTER_BUCKETS = 2048


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and where each
    text's hashes end. Shorter texts have their whole word sequence as one."""
    texts = Texts(column, lower=True)
    starts, stops, ends = texts.words()
    hashes = texts.hashes(starts, stops)
    rows, left = row_of(ends), np.repeat(ends[1:], np.diff(ends)) - np.arange(len(hashes))
    counts = np.diff(ends)[rows]
    first = (left >= words) | (left == counts)
    at = np.flatnonzero(first)
    shingles = np.zeros(len(at), np.uint64)
    for k in range(words):
        inside = left[at] > k
        shingles[inside] = mix(shingles[inside] * np.uint64(3) + hashes[at[inside] + k])
    rows = rows[at]
    order = np.lexsort((shingles, rows))
    rows, shingles = rows[order], shingles[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(rows[new], np.arange(len(texts) + 1))


def set_names(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit name for each set; equal sets have equal names."""
    total = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles), out=total[1:])
    return mix(total[ends[1:]] - total[ends[:-1]] + np.diff(ends).astype(np.uint64)).view(np.int64)


def registers(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A row of registers for each set that is not empty. The exponent and the
    first ten bits of the fraction of a floating-point number are the leading
    zeros and the bits behind them."""
    filled = ends[:-1][np.diff(ends) > 0]
    out = np.empty((len(filled), REGISTERS), np.int32)
    for i, factor in enumerate(_FACTORS):
        least = np.minimum.reduceat(shingles * factor, filled) if len(filled) else shingles
        out[:, i] = (np.maximum(least, np.uint64(1)).astype(np.float64).view(np.uint64) >> np.uint64(42)).astype(np.int64) - (1023 << 10)
    return (out - 32768).astype(np.int16)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, a hash of its text, size and name of its shingle set, and
    its registers (NULL for an empty set)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            shingles, ends = shingle_sets(part.column("text"), words)
            found = registers(shingles, ends)
            filled = np.diff(ends) > 0
            place = np.append(0, np.cumsum(filled) * REGISTERS)
            lists = pa.ListArray.from_arrays(pa.array(place, pa.int32()), pa.array(found.ravel(), pa.int16()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_hash"), pa.array(np.diff(ends), pa.int64()),
                                              pa.array(set_names(shingles, ends)), lists],
                                             ["doc_id", "text_hash", "n_shingles", "node", "registers"])

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
            .mapInArrow(sign, "doc_id bigint, text_hash bigint, n_shingles bigint, node bigint, registers array<smallint>"))


def estimated_jaccard(a: Column, b: Column, size_a: Column, size_b: Column) -> Column:
    """Share of equal registers, less those that are equal by chance: two
    different minima share the ten bits with a probability of about
    0.72 / 1024 * size_a * size_b / (size_a + size_b)^2."""
    equal = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x) / REGISTERS
    chance = 0.72 / 1024 * size_a * size_b / (size_a + size_b) ** 2
    return (equal - chance) / (1 - chance)


def _sets_of(docs: DataFrame, doc_ids: DataFrame, words: int) -> DataFrame:
    """The full shingle sets of the given documents, by node. A bitmap of
    fixed size keeps most other documents out before anything is shuffled."""
    bits = _FILTER_BUCKETS * 32768

    def bit(doc_id: Column) -> Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(bits))

    rows = (doc_ids.select(bit(F.col("doc_id")).alias("bit")).withColumn("bucket", F.floor(F.col("bit") / 32768))
            .groupBy("bucket").agg(F.bitmap_construct_agg(F.col("bit") % 32768).alias("bitmap")).collect())
    bitmap = np.zeros((_FILTER_BUCKETS, 4096), np.uint8)
    for row in rows:
        bitmap[row.bucket] = np.frombuffer(row.bitmap, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("bit").to_numpy()
            wanted = batch.filter(pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))
            for part in slices([wanted], "text"):
                shingles, ends = shingle_sets(part.column("text"), words)
                sets = [shingles[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(set_names(shingles, ends)), part.column("doc_id"), pa.array(sets, pa.binary())],
                                                 ["node", "doc_id", "shingles"])

    found = (docs.select(F.col("doc_id").cast("long"), "text").withColumn("bit", bit(F.col("doc_id")))
             .mapInArrow(collect_sets, "node bigint, doc_id bigint, shingles binary"))
    return found.join(doc_ids, (found.doc_id.eqNullSafe(doc_ids.doc_id)) & (found.node == doc_ids.node), "left_semi").dropDuplicates(["node"]).drop("doc_id")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint"))


def _with_roots(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The signatures of all rows with ``root``, equal for linked rows."""
    bound_batches(docs)
    signed = stage(signatures(docs, words), "signatures")
    nodes = (signed.filter("n_shingles > 0").groupBy("node")
             .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("registers").alias("registers")))
    nodes = stage(nodes, "nodes")
    bands = F.array(*(F.xxhash64(F.lit(b), *(F.col("registers")[b * ROWS + r] for r in range(ROWS))) for b in range(BANDS)))
    banded = nodes.select("node", F.explode(bands).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    members = stage(banded.join(shared, "band"), "band-members")
    candidates = stage(nodes.join(members.select("node").distinct(), "node"), "candidates")
    sets = stage(_sets_of(docs, candidates.select("doc_id", "node"), words), "shingle-sets")
    close = percent / 100 - 5 * (0.16 / REGISTERS) ** 0.5

    def worth_verifying(pairs: DataFrame) -> DataFrame:
        a, b = (candidates.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("registers").alias(f"registers_{x}")) for x in "ab")
        likely = estimated_jaccard(F.col("registers_a"), F.col("registers_b"), F.col("size_a"), F.col("size_b")) >= close
        sizes = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
        return pairs.join(a, "a").join(b, "b").filter(sizes).filter(likely).select("a", "b")

    links, groups = None, members.select("band", "node", F.col("node").alias("root"))
    for turn in range(PIVOT_ROUNDS + 1):
        mixed = groups.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                           F.min(F.struct(F.xxhash64("node", "band", F.lit(turn)), "node", "root")).alias("pivot")).filter("low != high")
        if turn < PIVOT_ROUNDS:
            pairs = (groups.join(mixed.select("band", F.col("pivot.node").alias("a"), F.col("pivot.root").alias("root_a")), "band")
                     .filter("root != root_a").select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct())
            new = stage(_verified(worth_verifying(pairs), sets, percent), "links")
        else:
            likely = components(stage(_likely_links(groups, mixed.select("band"), candidates, close, percent), "likely-links"))
            new = stage(_between_groups(groups, likely, sets, percent), "links")
        links = new if links is None else links.union(new)
        roots = components(links)
        groups = stage(members.join(roots, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root")), "groups")

    return signed.drop("registers").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar pairs.

    Needs ``doc_id`` and ``text``. Two documents are linked when their sets of
    ``words``-word shingles have a Jaccard similarity of ``percent`` or more.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    that links lead to) and ``kept`` (it is that document). Texts without
    words are linked with nothing. A NULL doc_id counts as greater than all
    others; rows that share a doc_id each keep a row of their own.
    """
    found = _with_roots(docs, words, percent)
    smallest = found.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (found.join(smallest, "root", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def _likely_links(members: DataFrame, mixed: DataFrame, candidates: DataFrame, close: float, percent: int) -> DataFrame:
    """Links between nodes of different groups that share a mixed band and may
    be similar by their sizes and registers.

    Not all such links leave a task, but enough to connect the same nodes. A
    band of more than ``BLOCK_NODES`` is dealt out in blocks, of which the
    nodes outside its largest group are compared with all.
    """
    sizes = (members.join(mixed, "band").groupBy("band", "root").agg(F.count("*").alias("n")).groupBy("band")
             .agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.sum("n").alias("n_all"), F.max("n").alias("n_largest")))
    # Stored, so that the join below is free to split a large band.
    sizes = stage(sizes, "band-sizes")
    blocks = F.ceil(F.col("n_all") / BLOCK_NODES).cast("int")
    query_blocks = F.ceil((F.col("n_all") - F.col("n_largest")) / BLOCK_NODES).cast("int")

    def place(side: int, query_block: Column, block: Column) -> Column:
        return F.struct(F.lit(side).alias("side"), query_block.alias("query_block"), block.alias("block"))

    def own(blocks: Column) -> Column:
        return F.pmod(F.xxhash64("node"), blocks).cast("int")

    alone = F.array(place(0, F.lit(0), F.lit(0)))
    queries = F.transform(F.sequence(F.lit(0), blocks - 1), lambda b: place(0, own(query_blocks), b))
    against = F.transform(F.sequence(F.lit(0), query_blocks - 1), lambda b: place(1, b, own(blocks)))
    places = F.when(blocks == 1, alone).when(F.col("root") == F.col("largest"), against).otherwise(F.concat(queries, against))
    rows = stage(members.join(sizes, "band").select("band", "node", "root", F.explode(places).alias("at"))
                 .select(F.xxhash64("band", "at.query_block", "at.block").alias("unit"), "at.side", "node", "root"), "band-blocks")
    bucket = F.pmod("unit", F.lit(rows.count() // BUCKET_ROWS + 1)).alias("bucket")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("unit", "ascending"), ("side", "ascending")]).combine_chunks()
        unit, side, node, root, size = (table.column(c).to_numpy() for c in ("unit", "side", "node", "root", "size"))
        signs = table.column("registers").combine_chunks().flatten().to_numpy().reshape(-1, REGISTERS)
        links = []
        borders = np.append(np.flatnonzero(np.diff(unit, prepend=unit[0] - 1)), len(unit)) if len(unit) else []
        for low, high in zip(borders[:-1], borders[1:]):
            group = np.arange(low, high)  # rows of this unit that links connect already, by one of them
            for i in range(low, min(high - 1, low + np.searchsorted(side[low:high], 1))):
                fits = (root[i + 1:high] != root[i]) & (group[i + 1 - low:] != group[i - low])
                others = np.flatnonzero(fits) + i + 1
                others = others[100 * np.minimum(size[others], size[i]) >= percent * np.maximum(size[others], size[i])]
                equal = (signs[others] == signs[i]).mean(axis=1)
                chance = 0.72 / 1024 * size[others] * size[i] / (size[others] + size[i]) ** 2.0
                others = others[(equal - chance) / (1 - chance) >= close]
                if len(others):
                    groups, first = np.unique(group[others - low], return_index=True)
                    links += [(node[i], node[j]) for j in others[first]]
                    group[np.isin(group, groups)] = group[i - low]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return (rows.join(candidates.select("node", "size", "registers"), "node").withColumn("bucket", bucket)
            .groupBy("bucket").applyInArrow(compare, "a bigint, b bigint"))


def _between_groups(members: DataFrame, likely: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links between nodes of different groups in one cluster of nodes that
    may be similar (``likely``: each node and the root of its cluster).

    A cluster's nodes outside its largest group are compared with all its
    nodes, block by block, inside the tasks; only links leave them.
    """
    clusters = likely.select("node", F.col("root").alias("cluster"))
    clusters = clusters.unionByName(clusters.select(F.col("cluster").alias("node"), "cluster").distinct())
    nodes = members.select("node", "root").distinct().join(clusters, "node")
    sizes = (nodes.groupBy("cluster", "root").agg(F.count("*").alias("n")).groupBy("cluster")
             .agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.sum("n").alias("n_all"), F.max("n").alias("n_largest"))
             .withColumn("blocks", F.ceil(F.col("n_all") / BLOCK_NODES).cast("int"))
             .withColumn("query_blocks", F.ceil((F.col("n_all") - F.col("n_largest")) / BLOCK_NODES).cast("int")))
    nodes = stage(nodes.join(sizes, "cluster").join(sets, "node"), "mixed-groups")

    def spread(blocks: Column, other: Column, name: str, other_name: str) -> list[Column]:
        own = F.pmod(F.xxhash64("node"), blocks).cast("int").alias(name)
        return [own, F.explode(F.sequence(F.lit(0), other - 1)).alias(other_name)]

    queries = (nodes.filter("root != largest")
               .select("cluster", "node", "root", "shingles", *spread(F.col("query_blocks"), F.col("blocks"), "query_block", "block")))
    against = nodes.select("cluster", "node", "root", "shingles", *spread(F.col("blocks"), F.col("query_blocks"), "block", "query_block"))

    def compare(queries: pa.Table, against: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in against.column("shingles")]
        sizes = np.array([len(x) for x in sets], np.int64)
        nodes, roots = (against.column(c).to_numpy() for c in ("node", "root"))
        items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        order = np.argsort(items, kind="stable")
        items, owners = items[order], np.repeat(np.arange(len(sets)), sizes)[order]
        a, b = [], []
        for node, root, x in zip(queries.column("node").to_pylist(), queries.column("root").to_pylist(), queries.column("shingles")):
            x = np.frombuffer(x.as_buffer(), np.uint64)
            low, high = np.searchsorted(items, x), np.searchsorted(items, x, "right")
            counts = high - low
            entry = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            common = np.bincount(owners[entry], minlength=len(sets))
            linked = (100 * common >= percent * (len(x) + sizes - common)) & (roots != root)
            b += nodes[linked].tolist()
            a += [node] * (len(b) - len(a))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    keys = ("cluster", "query_block", "block")
    return queries.groupBy(*keys).cogroup(against.groupBy(*keys)).applyInArrow(compare, "a bigint, b bigint")


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, with all its columns: the
    one with the smallest doc_id, NULL last.

    Every row is judged by its own text. Rows that share a doc_id, or have
    none, replace each other only if their texts are near copies; of rows equal
    in id and text one stays. Texts without words all stay.
    """
    place = F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "text_hash")
    found = _with_roots(docs, words, percent).filter("n_shingles > 0").withColumn("place", place)
    best = stage(found.groupBy("root").agg(F.min("place").alias("best"), F.count("*").alias("n")).filter("n > 1").drop("n"), "kept-copies")
    # For each text that has near copies: does it stay, and how often is it there?
    judged = stage(found.join(best, "root").groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
                   .agg(F.max(F.col("place") == F.col("best")).alias("stays"), F.count("*").alias("n")).filter("not stays or n > 1"), "removed")
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.col("doc_id").cast("long").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("hash"))
    once = rows.join(judged, same, "left_anti")
    repeated = rows.join(judged.filter("stays"), same, "left_semi").dropDuplicates(["own_id", "own_hash"])
    return once.unionByName(repeated).select("document.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=2)
