"""Documents as files of packed token ids.

Documents are range-partitioned by id and encoded where they land, so the
files hold them in ascending order. One row of the files holds the documents
of one slice: their ids and lengths, and all their tokens packed with
Simple-8b. Parquet carries the rows, so tasks commit whole files only.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from usagelake.llm import simple8b
from usagelake.llm.staging import bound_batches
from usagelake.llm.textbytes import Texts, slices
from usagelake.session import run_dir
from usagelake.sources.tables import read_table

FILE_SCHEMA = ("part int, piece int, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, "
               "words binary, block_offsets binary, escapes binary")

#: Words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


#: ASCII punctuation, without the apostrophe (it starts pieces like 's) and
#: the characters of special tokens.
_MARKS = np.isin(np.arange(256), list(b'!"#$%&()*+,-./:;=?@[\\]^_`{}~'))
_LETTERS = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"))


class WordTokenizer:
    """Token ids of texts, word by word.

    For tokenizers that lower-case text, drop white space and never join
    letters or digits with other characters, the ids of a text are those of
    its words, cut between ASCII letters and punctuation. Each different piece
    needs to be encoded only once.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self._words = np.zeros(0, np.uint64)
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, names: np.ndarray, words: list[str]) -> None:
        ids, lengths = [self._ids], []
        for at in range(0, len(words), 4096):
            found = [x.ids for x in self._tokenizer.encode_batch_fast(words[at:at + 4096], add_special_tokens=False)]
            lengths += map(len, found)
            ids.append(np.fromiter((i for x in found for i in x), np.uint32))
        lengths = np.array(lengths, np.int64)
        starts = len(self._ids) + np.cumsum(lengths) - lengths
        places = np.searchsorted(self._words, names)
        self._words = np.insert(self._words, places, names)
        self._starts = np.insert(self._starts, places, starts)
        self._lengths = np.insert(self._lengths, places, lengths)
        self._ids = np.concatenate(ids)

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text followed by ``end_id``, and ids per text."""
        texts = Texts(column)
        if b"<|" not in texts.data.tobytes():  # the case of special tokens counts
            texts = Texts(column, lower=True)
        mark, letter = _MARKS[texts.data], _LETTERS[texts.data]
        starts, stops, ends = texts.words(np.flatnonzero(mark[:-1] & letter[1:] | letter[:-1] & mark[1:]) + 1)
        names, first, which = np.unique(texts.hashes(starts, stops), return_index=True, return_inverse=True)
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        places = np.searchsorted(self._words, names)
        known = places < len(self._words)
        known[known] = self._words[places[known]] == names[known]
        if not known.all():
            new = first[~known]
            data = texts.data.tobytes()
            self._learn(names[~known], [data[a:b].decode("utf-8", "replace") for a, b in zip(starts[new].tolist(), stops[new].tolist())])
            places = np.searchsorted(self._words, names)
        places = places[which]
        # one more "word" behind each text stands for the end id
        sizes = np.insert(self._lengths[places], ends[1:], 1)
        sources = np.insert(self._starts[places], ends[1:], len(self._ids))
        before = np.cumsum(sizes) - sizes
        ids = np.append(self._ids, np.uint32(end_id))[np.arange(sizes.sum()) + np.repeat(sources - before, sizes)]
        last = ends[1:] + np.arange(len(texts))
        return ids, np.diff(before[last] + 1, prepend=0)


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each Python worker, which Spark uses for many tasks."""
    if definition not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[definition] = WordTokenizer(definition)
    return _tokenizers[definition]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode ``text`` (NULL: empty) of every document and write the ids in
    ascending ``doc_id`` order (NULL first). Returns the files as a table.

    The tokenizer must drop white space, as ``word_bpe_49k.json`` does.
    Repeated rows and ids are all written.
    """
    bound_batches(docs)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = _tokenizer(definition), TaskContext.get().partitionId()
        for piece, rows in enumerate(slices(batches, "text")):
            ids, lengths = tokenizer.encode(rows.column("text"), end_id)
            packed = simple8b.pack(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([piece], pa.int32()), pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([len(ids)], pa.int64()), pa.array([packed.words.tobytes()], pa.binary()),
                 pa.array([packed.offsets.tobytes()], pa.binary()), pa.array([packed.escapes.tobytes()], pa.binary())],
                ["part", "piece", "doc_ids", "lengths", "n_ids", "words", "block_offsets", "escapes"])

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(encode, FILE_SCHEMA).write.option("parquet.block.size", 16 << 20).parquet(path)
    return docs.sparkSession.read.schema(FILE_SCHEMA).parquet(path)


def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """The rows of token files with their ids and the end of each document."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            ids = simple8b.unpack(simple8b.Packed(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["block_offsets"], np.int32),
                                                  np.frombuffer(row["escapes"], np.uint64), row["n_ids"]))
            yield row, ids.astype("<u4"), np.cumsum(row["lengths"])


def read_token_ids(files: DataFrame) -> DataFrame:
    """``doc_id`` and its token ``ids``, one row per document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, ends in decode_files(batches):
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), lists], ["doc_id", "ids"])

    return files.mapInArrow(read, "doc_id bigint, ids array<bigint>")


def token_index(files: DataFrame) -> DataFrame:
    """Where each document lies in the stream of all ids, and a checksum of
    its ids as little-endian unsigned 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, ends in decode_files(batches):
            starts = np.append(0, ends[:-1])
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
            n = len(ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * n, pa.int32()), pa.array([row["piece"]] * n, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(ends - starts, pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "part", "piece", "at", "n_tokens", "ids_crc32"])

    pieces = files.select("part", "piece", "n_ids")
    parts = pieces.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    earlier = (Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("part_start"))
    in_part = Window.partitionBy("part").orderBy("piece").rowsBetween(*earlier)
    starts = (pieces.withColumn("piece_start", F.coalesce(F.sum("n_ids").over(in_part), F.lit(0)))
              .join(parts, "part").select("part", "piece", (F.col("part_start") + F.col("piece_start")).alias("before")))
    found = files.mapInArrow(read, "doc_id bigint, part int, piece int, at bigint, n_tokens bigint, ids_crc32 bigint")
    return (found.join(starts, ["part", "piece"])
            .select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))


def encode_documents(docs: DataFrame) -> DataFrame:
    """Write token files of the documents to the shared folder, read them back
    and return the token index."""
    path = run_dir(docs.sparkSession, "token-files")
    return token_index(write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents; one row per document, read from the files."""
    return encode_documents(read_table(spark, data_dir, "documents"))
