"""Compact rows for exchanging documents and sorted numbers between tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20


def blocks_of(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Deal documents (``doc_id``, ``text`` and others) into blocks of about so
    many bytes of text. Returns rows of a ``block`` and compressed documents,
    and the number of blocks."""
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    n_blocks = size // block_bytes + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            block = batch.column("block").to_numpy()
            order = np.argsort(block, kind="stable")
            known, first = np.unique(block[order], return_index=True)
            payloads = []
            for rows in np.split(order, first[1:]):
                part = batch.drop_columns(["block"]).take(pa.array(rows))
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=options) as writer:
                    writer.write_batch(part)
                payloads.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(known, pa.int64()), pa.array(payloads, pa.binary())], ["block", "documents"])

    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))).mapInArrow(pack, "block bigint, documents binary"), n_blocks


def documents_of(block: pa.Table) -> pa.Table:
    """The documents of a block."""
    parts = [pa.ipc.open_stream(x.as_buffer()).read_all() for x in block.column("documents")]
    return pa.concat_tables(parts).combine_chunks()


def squeeze(values: np.ndarray) -> bytes:
    """Bytes by significance, so that the shuffle's compression finds the zeros."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes() if len(values) else b""


def expand(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def range_cuts(names: np.ndarray, range_bits: int) -> np.ndarray:
    """Where each of 2**range_bits ranges begins and ends in sorted numbers."""
    firsts = np.arange(1, 1 << range_bits, dtype=np.uint64) << np.uint64(64 - range_bits)
    return np.concatenate([[0], np.searchsorted(names, firsts), [len(names)]])
