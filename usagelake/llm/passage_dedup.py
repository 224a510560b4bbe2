"""Removing passages that occur in an earlier document, to the byte.

A byte goes when a string of 50 bytes covers it that also starts in a document
with a smaller id. Comparing all strings would move the corpus fifty times
over, so each string is looked up by its anchor, the smallest hash among its
24-byte substrings: equal strings have equal anchors, and neighbours share one.

1. Blocks of documents send their anchors with a 64-bit hash of the surrounding text,
   the union of the strings that have the anchor. If all documents with an
   anchor agree on that text, the smallest id decides.
2. Where they differ (the ends of a copied passage, edits in a copy), equal
   strings still agree on 13 bytes before or behind the anchor. Each different
   surrounding that does is sent once. Suffixes of these texts are grouped by
   breadth-first backward extension on their Burrows-Wheeler transform: the
   boundaries between longer common prefixes follow from those between shorter
   ones, and the search stops at 50 bytes. What no boundary divides is equal.
3. An anchor in a widespread passage can have a surrounding for every document.
   Those would not fit into one task, so each block cuts them into their strings
   of 50 bytes, and sends every string once, with its smallest id. Dealt over all
   tasks by their hashes, the strings are compared by the same search.

Every block sends a row to every range of anchors, so there are few, large ranges.
What must be compared in one is searched in small parts, whose arrays stay in the
processor's cache.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelake.llm.packed import blocks_of, documents_of, expand, range_cuts, squeeze
from usagelake.llm.staging import stage
from usagelake.llm.textbytes import Texts, covered, mix, row_of, slices, sums_by_row
from usagelake.sources.tables import read_table

LENGTH = 50
ANCHOR = 24
REACH = LENGTH - ANCHOR
SIDE = REACH // 2
NAME_BITS = 40

#: Bytes of text hashed at once.
SLICE_BYTES = 1 << 18

#: Texts searched together, apart from those of one anchor, which always are.
PART_TEXTS = 500

#: If more surroundings of one anchor must be compared, they are cut into strings and dealt out.
MOST_TOGETHER = 1000

_LAST = np.uint64(2**64 - 1)
_PLACE = np.uint64((1 << 32) - 1)


def _ids(docs: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Document ids; NULL comes last."""
    return docs.column("doc_id").fill_null(2**63 - 1).to_numpy()


def order_of(names: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """The stable order by names, then by the other keys. Only rows that share
    their name need the slower sort by several keys."""
    order = np.argsort(names)
    same = names[order[1:]] == names[order[:-1]]
    at = np.flatnonzero(np.append(same, False) | np.append(False, same)) if len(names) else order
    rows = np.sort(order[at])
    order[at] = rows[np.lexsort((*(x[rows] for x in reversed(others)), names[rows]))]
    return order


def window_anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all strings of 50 bytes, the place of each one's anchor, and
    the hashes of the anchors by place."""
    n = len(texts.data)
    left = np.repeat(texts.ends[1:], np.diff(texts.ends)) - np.arange(n)
    names = np.full(n, _LAST)
    found = texts.hashes_of_length(ANCHOR)
    names[:len(found)] = found
    names[left < ANCHOR] = _LAST
    least = names & ~_PLACE | np.arange(n, dtype=np.uint64)
    width = 1
    while width <= REACH:
        step = min(width, REACH + 1 - width)
        if n > step:
            least[:-step] = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.flatnonzero(left >= LENGTH)
    return starts, (least[starts] & _PLACE).astype(np.int64), names


class Entries(NamedTuple):
    """The different pairs of anchor and surrounding text in a block."""
    names: np.ndarray  # sorted
    around: np.ndarray
    sides: np.ndarray  # a byte each for the text before and behind the anchor; 0: too short
    first_doc: np.ndarray  # smallest id that has the pair
    texts: list[bytes]  # only where asked for


class Windows(NamedTuple):
    """The strings of one slice, in runs of neighbours with the same anchor:
    first start, length and entry of each run."""
    part: pa.RecordBatch
    data: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    counts: np.ndarray
    entry: np.ndarray


def _side_bytes(texts: Texts, starts: np.ndarray, long_enough: np.ndarray) -> np.ndarray:
    sides = np.zeros(len(starts), np.uint8)
    starts = starts[long_enough]
    sides[long_enough] = np.maximum(texts.hashes(starts, starts + SIDE) >> np.uint64(56), np.uint64(1))
    return sides


def entries_of(docs: pa.Table, range_bits: int, wanted: np.ndarray | None = None) -> tuple[Entries, list[Windows]]:
    """All entries of a block and the strings that belong to them. ``wanted``
    marks the entries whose surrounding text is needed, in place of the sides."""
    found, windows, total = [], [], 0
    unused = np.uint64(64 - NAME_BITS - range_bits)
    for part in slices(docs.sort_by("doc_id").combine_chunks().to_batches(), "text", SLICE_BYTES):
        texts = Texts(part.column("text"))
        starts, places, names = window_anchors(texts)
        new = np.ones(len(places), bool)
        new[1:] = places[1:] != places[:-1]
        runs = np.flatnonzero(new)
        counts = np.diff(np.append(runs, len(places)))
        low, anchors = starts[runs], places[runs]
        high = low + counts - 1 + LENGTH
        around = texts.hashes(low, high)
        if wanted is None:
            before = _side_bytes(texts, anchors - SIDE, anchors - low >= SIDE)
            behind = _side_bytes(texts, anchors + ANCHOR, high - anchors - ANCHOR >= SIDE)
        else:
            before = behind = np.zeros(len(runs), np.uint8)
        spread = mix(names[anchors]) >> unused << unused  # anchors have small hashes, which would crowd the first ranges
        found.append((spread, around, before.astype(np.uint16) << 8 | behind, _ids(part)[row_of(texts.ends)[low]], low, high, np.full(len(runs), len(windows))))
        windows.append(Windows(part, texts.data, texts.ends, low, counts, np.arange(total, total + len(runs))))
        total += len(runs)
    names, around, sides, ids, low, high, part = (np.concatenate(x) for x in zip(*found))
    order = order_of(names, around)  # stable: smaller ids stay in front, NULL last
    new = np.ones(total, bool)
    new[1:] = (names[order[1:]] != names[order[:-1]]) | (around[order[1:]] != around[order[:-1]])
    place = np.empty(total, np.int64)
    place[order] = np.cumsum(new) - 1
    first = order[new]
    texts = [windows[part[i]].data[low[i]:high[i]].tobytes() for i in first[wanted]] if wanted is not None else []
    return Entries(names[first], around[first], sides[first], ids[first], texts), [w._replace(entry=place[w.entry]) for w in windows]


def worth_comparing(names: np.ndarray, around: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Which entries agree with a different one of the same name on the text
    before or behind the anchor. Two texts with a common string of 50 bytes
    around the anchor do."""
    found = np.zeros(len(names), bool)
    for side in (sides >> 8, sides & 255):
        at = np.flatnonzero(side)
        at = at[np.lexsort((around[at], side[at], names[at]))]
        if not len(at):
            continue
        new = np.ones(len(at), bool)
        new[1:] = (names[at[1:]] != names[at[:-1]]) | (side[at[1:]] != side[at[:-1]])
        group = np.flatnonzero(new)
        last = np.append(group[1:], len(at)) - 1
        found[at] |= (around[at[group]] != around[at[last]])[np.cumsum(new) - 1]
    return found


def _sorted_suffixes(data: np.ndarray, n: int, depth: int) -> np.ndarray:
    """The first n suffixes in the order of their first ``depth`` symbols or
    more, by prefix doubling. Only those still tied are sorted again."""
    padded = np.append(data, np.zeros(7, data.dtype)).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(7):
        key = key * np.uint64(257) + padded[k:k + n]
    suffixes, rank = np.empty(n, np.int64), np.empty(n, np.uint64)
    tied = places = np.arange(n)
    length = 7
    while True:
        by = np.argsort(key)
        tied, key = tied[by], key[by]
        suffixes[places] = tied
        new = np.ones(len(tied), bool)
        new[1:] = key[1:] != key[:-1]
        rank[tied] = places[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        again = ~new
        again[:-1] |= ~new[1:]
        tied, places = tied[again], places[again]
        if length >= depth or not len(tied):
            return suffixes
        # behind the last suffix there are only zeros, as in it
        key = rank[tied] << np.uint64(32) | rank[np.minimum(tied + length, n - 1)]
        length *= 2


def equal_prefix_groups(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first ``depth`` symbols, and whether each
    one differs in them from the one before it. Symbols are integers from 0 to
    256, and the data must end with ``depth`` zeros; the suffix that consists
    of them is the last one counted."""
    n = len(data) - depth + 1
    suffixes = _sorted_suffixes(data, n, depth)
    first = data[suffixes]
    divided = np.ones(n, bool)
    divided[1:] = first[1:] != first[:-1]

    # The Burrows-Wheeler transform: the symbol before each suffix. In its stable order, the j-th
    # row extended by its symbol is row j. The suffix of zeros extends nothing and stays in front.
    transform = np.where(suffixes > 0, data[suffixes - 1], -1).astype(np.int16)
    extended = np.argsort(transform, kind="stable")
    extended[0] = 0
    waiting = np.flatnonzero(~divided)
    before, here = extended[waiting - 1], extended[waiting]
    boundaries = divided
    for _ in range(1, depth):
        # two neighbours differ in one symbol more if a boundary lies between the rows they extend
        passed = np.cumsum(boundaries, dtype=np.int32)
        found = passed[here] != passed[before]
        boundaries = np.zeros(n, bool)
        boundaries[waiting[found]] = True
        divided |= boundaries
        waiting, before, here = waiting[~found], before[~found], here[~found]
        if not found.any():
            break
    return suffixes, divided


def earlier_windows(texts: list[bytes], ids: np.ndarray) -> np.ndarray:
    """For each text, a bit for each of its 50-byte strings (by start) that
    also lies in a text with a smaller id."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int16) + 1
    ends = np.cumsum(sizes + 1)
    data[ends - 1] = 0
    suffixes, new = equal_prefix_groups(np.append(data, np.zeros(LENGTH, np.int16)), LENGTH)
    owner = np.append(np.repeat(np.arange(len(texts)), sizes + 1), len(texts) - 1)
    smallest = np.minimum.reduceat(ids[owner[suffixes]], np.flatnonzero(new))[np.cumsum(new) - 1]
    start = suffixes - (ends - sizes - 1)[owner[suffixes]]
    earlier = (smallest < ids[owner[suffixes]]) & (start + LENGTH <= sizes[owner[suffixes]])
    bits = np.zeros(len(texts), np.uint64)
    np.bitwise_or.at(bits, owner[suffixes[earlier]], np.uint64(1) << start[earlier].astype(np.uint64))
    return bits


def smallest_ids(names: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different names, sorted; the smallest id of each; and which of them
    each given name is."""
    known, which = np.unique(names, return_inverse=True)
    least = np.full(len(known), 2**63 - 1)
    np.minimum.at(least, which, ids)
    return known, least, which


def strings_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all 50-byte strings of the texts, the text each one lies in,
    and where it starts there."""
    found, total = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    for part in slices([pa.record_batch({"text": pa.array(texts, pa.binary())})], "text", SLICE_BYTES):
        data = Texts(part.column("text"))
        owner = row_of(data.ends)
        starts = np.flatnonzero(data.ends[1:][owner] - np.arange(len(owner)) >= LENGTH)
        owner = owner[starts]
        found.append((data.hashes_of_length(LENGTH)[starts], owner + total, starts - data.ends[owner]))
        total += part.num_rows
    return tuple(np.concatenate(x) for x in zip(*found))


def with_repeated_strings(texts: list[bytes]) -> np.ndarray:
    """Which texts have a 50-byte string whose hash occurs more than once."""
    hashes, owner, _ = strings_of(texts)
    order = np.argsort(hashes)
    again = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    found = np.zeros(len(texts), bool)
    found[owner[order[again]]] = found[owner[order[again + 1]]] = True
    return found


def earlier_in_parts(texts: list[bytes], ids: np.ndarray, dealt: np.ndarray) -> np.ndarray:
    """The same, where only texts dealt the same number can have a string in
    common. Those without a string whose hash occurs again are not searched."""
    likely = np.flatnonzero(with_repeated_strings(texts))
    order = likely[np.argsort(dealt[likely], kind="stable")]
    first = np.flatnonzero(np.diff(dealt[order], prepend=-1))
    bits = np.zeros(len(texts), np.uint64)
    for at in np.split(order, first[1:][np.diff(first // PART_TEXTS) > 0]):
        if len(at):
            bits[at] = earlier_windows([texts[i] for i in at.tolist()], ids[at])
    return bits


def bits_of_ranges(n_blocks: int) -> int:
    """Binary logarithm of the number of ranges. Every block sends a row to
    every range, so beyond 64 there are at most half as many as blocks."""
    return min(max(n_blocks.bit_length() - 2, 6), 20)


def remove_earlier_passages(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a
    document with a smaller id.

    Needs ``doc_id`` and ``text``, taken as UTF-8 bytes (NULL: empty). Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes)
    and ``kept``, the bytes that stay. Strings never cross documents, and rows
    with the same id are not earlier than each other; a NULL id comes last.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    blocks, n_blocks = blocks_of(docs)
    range_bits = bits_of_ranges(n_blocks)
    ranges = np.arange(1 << range_bits)

    def rows(block: pa.Table, cuts: np.ndarray, extra: dict[str, pa.Array], first_range: int = 0) -> pa.Table:
        sent = pa.table({"range": pa.array(ranges + first_range, pa.int32()), "block": pa.array([block.column("block")[0].as_py()] * len(ranges), pa.int64()), **extra})
        return sent.filter(pa.array(np.diff(cuts) > 0))

    def pieces(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
        return pa.array([squeeze(values[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())

    def send_anchors(block: pa.Table) -> pa.Table:
        entries, _ = entries_of(documents_of(block), range_bits)
        cuts = range_cuts(entries.names, range_bits)
        steps = np.diff(entries.names, prepend=np.uint64(0))
        inner = cuts[:-1][np.diff(cuts) > 0]
        steps[inner] = entries.names[inner]
        return rows(block, cuts, {"names": pieces(steps, cuts), "around": pieces(entries.around, cuts), "sides": pieces(entries.sides, cuts), "ids": pieces(entries.first_doc, cuts)})

    def send_texts(block: pa.Table, texts: list[bytes], names: np.ndarray, ids: np.ndarray, first_range: int = 0) -> pa.Table:
        cuts = range_cuts(names, range_bits)
        joined = pa.array([b"".join(texts[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
        dealt = (names << np.uint64(range_bits) >> np.uint64(48)).astype(np.uint16)
        return rows(block, cuts, {"texts": joined, "sizes": pieces(np.array([len(t) for t in texts], np.uint8), cuts), "dealt": pieces(dealt, cuts), "ids": pieces(ids, cuts)}, first_range)

    def judge_anchors(sent: pa.Table) -> pa.Table:
        """Per entry: 1 if an earlier document has the same surroundings, 2 if
        other surroundings must be compared, 3 if those are too many for one task."""
        names = [np.cumsum(expand(x, np.uint64), dtype=np.uint64) for x in sent.column("names").to_pylist()]
        ends = np.cumsum([len(x) for x in names])[:-1]
        names = np.concatenate(names)
        around = np.concatenate([expand(x, np.uint64) for x in sent.column("around").to_pylist()])
        sides = np.concatenate([expand(x, np.uint16) for x in sent.column("sides").to_pylist()])
        ids = np.concatenate([expand(x, np.int64) for x in sent.column("ids").to_pylist()])
        order = order_of(names, around, ids)
        new = np.ones(len(order), bool)
        new[1:] = (names[order[1:]] != names[order[:-1]]) | (around[order[1:]] != around[order[:-1]])
        earlier = ids[order] > ids[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        verdict = np.zeros(len(order), np.uint8)
        verdict[order[earlier]] = 1
        first = order[~earlier]
        shared = np.zeros(len(first) + 1, bool)
        shared[1:-1] = names[first[1:]] == names[first[:-1]]
        first = first[shared[1:] | shared[:-1]]
        first = first[worth_comparing(names[first], around[first], sides[first])]
        _, which, together = np.unique(names[first], return_inverse=True, return_counts=True)
        verdict[first] = np.where(together[which] > MOST_TOGETHER, 3, 2)
        return pa.table({"block": sent.column("block"), "range": sent.column("range"), "verdicts": pa.array([x.tobytes() for x in np.split(verdict, ends)], pa.binary())})

    judged = stage(blocks.groupBy("block").applyInArrow(send_anchors, "range int, block bigint, names binary, around binary, sides binary, ids binary")
                   .groupBy("range").applyInArrow(judge_anchors, "block bigint, range int, verdicts binary"), "anchors")

    def verdicts(judged: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(judged.sort_by("range").column("verdicts").drop_null().to_pylist()), np.uint8)

    def send_surroundings(block: pa.Table, judged: pa.Table) -> pa.Table:
        verdict = verdicts(judged)
        open_, crowded = np.flatnonzero(verdict == 2), np.flatnonzero(verdict == 3)
        entries, _ = entries_of(documents_of(block), range_bits, wanted=np.concatenate([open_, crowded]))
        whole, widespread = entries.texts[:len(open_)], entries.texts[len(open_):]
        hashes, owner, start = strings_of(widespread)
        names, ids, _ = smallest_ids(hashes, entries.first_doc[crowded][owner])
        first = np.unique(hashes, return_index=True)[1]
        strings = [widespread[i][at:at + LENGTH] for i, at in zip(owner[first].tolist(), start[first].tolist())]
        return pa.concat_tables([send_texts(block, whole, entries.names[open_], entries.first_doc[open_]),
                                 send_texts(block, strings, names, ids, len(ranges))])

    def judge_surroundings(sent: pa.Table) -> pa.Table:
        texts, counts = [], []
        for data, sizes in zip(sent.column("texts").to_pylist(), sent.column("sizes").to_pylist()):
            ends = np.cumsum(np.frombuffer(sizes, np.uint8), dtype=np.int64).tolist()
            texts += [data[a:b] for a, b in zip([0, *ends], ends)]
            counts.append(len(ends))
        ids = np.concatenate([expand(x, np.int64) for x in sent.column("ids").to_pylist()])
        dealt = np.concatenate([expand(x, np.uint16) for x in sent.column("dealt").to_pylist()]).astype(np.int64)
        bits = earlier_in_parts(texts, ids, dealt)
        return pa.table({"block": sent.column("block"), "range": sent.column("range"),
                         "bits": pa.array([squeeze(x) for x in np.split(bits, np.cumsum(counts)[:-1])], pa.binary())})

    compared = stage(blocks.groupBy("block").cogroup(judged.groupBy("block")).applyInArrow(send_surroundings, "range int, block bigint, texts binary, sizes binary, dealt binary, ids binary")
                     .groupBy("range").applyInArrow(judge_surroundings, "block bigint, range int, bits binary"), "surroundings")

    def remove(block: pa.Table, judged: pa.Table) -> pa.Table:
        verdict = verdicts(judged)
        crowded = np.flatnonzero(verdict == 3)
        entries, windows = entries_of(documents_of(block), range_bits, wanted=crowded)
        bits = np.where(verdict == 1, _LAST, np.uint64(0))
        judged = judged.filter(judged.column("bits").is_valid()).sort_by("range")
        compared = judged.column("bits").to_pylist()
        n = int(np.sum(judged.column("range").to_numpy() < len(ranges)))
        bits[verdict == 2] = np.concatenate([np.zeros(0, np.uint64), *(expand(x, np.uint64) for x in compared[:n])])
        hashes, owner, start = strings_of(entries.texts)
        ids = entries.first_doc[crowded][owner]
        _, least, which = smallest_ids(hashes, ids)
        elsewhere = np.concatenate([np.zeros(0, np.uint64), *(expand(x, np.uint64) for x in compared[n:])]) > 0
        earlier = elsewhere[which] | (least[which] < ids)
        np.bitwise_or.at(bits, crowded[owner[earlier]], np.uint64(1) << start[earlier].astype(np.uint64))
        parts = []
        for part, data, ends, low, counts, entry in windows:
            seen = np.where(entries.first_doc[entry] < _ids(part)[row_of(ends)[low]], _LAST, bits[entry])
            low, counts, seen = low[seen > 0], counts[seen > 0], seen[seen > 0]
            offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            gone = (np.repeat(seen, counts) >> offset.astype(np.uint64) & np.uint64(1)).astype(bool)
            starts = (np.repeat(low, counts) + offset)[gone]
            gone = covered(starts, starts + LENGTH, len(data))
            first = gone.copy()
            first[1:] &= ~gone[:-1] | (np.diff(row_of(ends)) > 0)
            kept = np.append(0, np.cumsum(~gone))[ends]
            parts.append(pa.table({"doc_id": part.column("doc_id"), "n_bytes": pa.array(np.diff(ends), pa.int64()), "n_removed": pa.array(sums_by_row(gone, ends), pa.int64()),
                                   "n_spans": pa.array(sums_by_row(first, ends), pa.int64()),
                                   "kept": pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(data[~gone])])}))
        return pa.concat_tables(parts)

    both = judged.unionByName(compared, allowMissingColumns=True)
    return blocks.groupBy("block").cogroup(both.groupBy("block")).applyInArrow(remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once earlier passages are removed."""
    found = remove_earlier_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
