"""Token-id files: documents tokenized, Huffman-coded and written in document order.

A dataset is a folder with two Parquet tables, readable from any store that
Spark reads:

- ``codebook``: the code length of each token id (one row);
- ``documents``: one row per document, sorted by doc_id across its shards,
  each an independent block: its ids as Huffman bits, the bit offsets of its
  256-id segments, its number of ids and the ids before it in its shard.

Code lengths come from the counts of all ids in all documents.
"""

from __future__ import annotations

import functools
import json
import string
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerlens.llm.columns import ROWS_PER_SLICE
from tickerlens.llm.huffman import SEGMENT, Codebook, code_lengths
from tickerlens.session import scratch_folder

#: Texts of this size together are split and encoded at a time, which bounds a worker's memory.
SLICE_BYTES = 8_000_000
CHUNKS_PER_CALL = 128
PUNCTUATION_AT_END = r"(?P<end>[!-/:-@\[-`{-~]*)$"
#: Letters that stay single letters in lower case and composed form.
PLAIN_LETTERS = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
#: Stands between chunks that are encoded in one call. No other character has a zero byte.
MARK = "\0"


def is_word(text: str) -> bool:
    """Whether ``text`` has only letters, and still does in lower case and composed form."""
    return unicodedata.normalize("NFC", text).lower().isalpha() and max(text) < "\U00010000"


def are_words(texts: pa.Array) -> pa.Array:
    plain = pc.match_substring_regex(texts, PLAIN_LETTERS)
    others = pa.array(map(is_word, texts.filter(pc.invert(plain)).to_pylist()), pa.bool_())
    return pc.replace_with_mask(plain, pc.invert(plain), others)


class ChunkEncoder:
    """Encodes texts by their distinct chunks.

    It fits byte-level vocabularies that mark the ends of words, drop white
    space and keep letters apart from punctuation.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix = json.loads(vocabulary)["model"]["end_of_word_suffix"]
        mark = self._ids(MARK)
        if not suffix or len(mark) != 1:
            raise ValueError("the vocabulary doesn't mark the ends of words, or has no token for a zero byte")
        self.mark = mark[0]
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(with_added_tokens=True), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _encoded(self, chunks: pa.Array, words: bool) -> pa.Array:
        """The ids of each chunk. Groups are encoded at once; ends of words, or else marks, tell their ids apart.

        The tokenizer's time for a text grows faster than its length, so groups are small.
        """
        starts = np.append(np.arange(0, len(chunks), CHUNKS_PER_CALL), len(chunks))
        groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), chunks), " " if words else f" {MARK} ")
        encoded = self.tokenizer.encode_batch_fast(groups.to_pylist(), add_special_tokens=False)
        found, sizes = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for start, end, encoding in zip(starts[:-1], starts[1:], encoded, strict=True):
            ids = np.array(encoding.ids, np.uint32)
            if words:
                ends = np.flatnonzero(self.ends_word[ids]) + 1
            else:
                marks = np.flatnonzero(ids == self.mark)
                ends = np.append(marks - np.arange(len(marks)), len(ids) - len(marks))
                ids = np.delete(ids, marks)
            if len(ends) != end - start:  # a chunk holds marks itself
                each = [self._ids(chunk) for chunk in chunks[start:end].to_pylist()]
                ids, ends = np.concatenate(each), np.cumsum([len(e) for e in each])
            found.append(ids)
            sizes.append(np.diff(ends, prepend=0))
        offsets = 4 * np.cumsum(np.concatenate(sizes))
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.concatenate(found))]
        return pa.Array.from_buffers(pa.binary(), len(chunks), buffers)

    def _parts(self, texts: pa.Array, words: bool) -> pa.Array:
        """The ids of each text, encoding equal ones once; none for a null or empty one."""
        distinct = pc.unique(texts.filter(pc.greater(pc.binary_length(texts), 0)))
        return self._encoded(distinct, words).take(pc.index_in(texts, value_set=distinct))

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """The ids of each text and ``end_id``, as little-endian unsigned 32-bit integers; null texts count as empty."""
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        chunks = split.flatten().dictionary_encode()
        # Punctuation after a word is encoded by itself.
        stems = pc.ascii_rtrim(chunks.dictionary, string.punctuation)
        words = are_words(stems)
        ends = pc.struct_field(pc.extract_regex(chunks.dictionary, PUNCTUATION_AT_END), "end")
        first = self._parts(pc.if_else(words, stems, None), words=True)
        rest = self._parts(pc.if_else(words, ends, chunks.dictionary), words=False)
        joined = pc.binary_join_element_wise(first, rest, b"", null_handling="replace", null_replacement=b"")
        _, starts, ids = joined.take(chunks.indices).buffers()
        bounds = np.frombuffer(starts, np.int32)[split.offsets.to_numpy()]
        whole = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(bounds), ids])
        return pc.binary_join_element_wise(whole, np.array([end_id], "<u4").tobytes(), b"")


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: str) -> ChunkEncoder:
    return ChunkEncoder(vocabulary)


@functools.lru_cache(maxsize=2)
def codebook(lengths: bytes) -> Codebook:
    return Codebook(np.frombuffer(lengths, np.uint8))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_SLICE):
            yield batch.slice(start, ROWS_PER_SLICE)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of (doc_id, text) with up to ``SLICE_BYTES`` of text, or a single longer one."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy().astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield batch.slice(start, end - start)
        start = end


def narrowed(ids: pa.Array, width: str) -> pa.Array:
    """Texts' 32-bit ids as numbers of another ``width``."""
    _, starts, data = ids.buffers()
    offsets = np.frombuffer(starts, np.int32)[ids.offset : ids.offset + len(ids) + 1] // 4
    numbers = np.frombuffer(data, "<u4")[offsets[0] : offsets[-1]].astype(width)
    offsets = (offsets - offsets[0]) * numbers.itemsize
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(numbers)])


def encoded(docs: DataFrame, vocabulary, end_id: int, width: str) -> DataFrame:
    """(doc_id, ids) of every document, the end id included, as numbers of ``width``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(vocabulary.value)
        for part in chain.from_iterable(map(_slices, batches)):
            yield pa.RecordBatch.from_arrays([part.column(0), narrowed(model.encode(part.column(1), end_id), width)], names=["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")


def id_counts(texts: DataFrame, width: str) -> np.ndarray:
    """How often each token id occurs in ``texts`` (ids). Tasks emit at most one row per id of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for part in _texts(batches):
            found = np.bincount(np.frombuffer(b"".join(part.column(0).to_pylist()), width), minlength=len(totals))
            found[: len(totals)] += totals
            totals = found
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], names=["id", "n"])

    counted = texts.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids, n = counted["id"].to_numpy(), counted["n"].to_numpy()
    counts = np.zeros(ids.max(initial=-1) + 1, np.int64)
    counts[ids] = n
    return counts


def write_token_files(docs: DataFrame, vocabulary_path: str, end_id: int, path: str) -> None:
    """Write the ids of every text of ``docs`` (doc_id, text), each followed by ``end_id``, below ``path``.

    Null texts count as empty. Rows are ordered by doc_id, null ids first, and
    rows that share an id by their ids. Texts are tokenized once, into a table
    in the checkpoint folder that the counts and the ordered files are made from.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    # Until they are coded, ids take two bytes each if all fit.
    most = max(end_id, Tokenizer.from_str(vocabulary.value).get_vocab_size(with_added_tokens=True))
    width = "<u2" if most < 1 << 16 else "<u4"
    unordered = scratch_folder(spark, "token-ids")
    encoded(docs, vocabulary, end_id, width).write.option("compression", "zstd").parquet(unordered)
    texts = spark.read.parquet(unordered)
    lengths = code_lengths(id_counts(texts, width)).tobytes()
    spark.createDataFrame([(bytearray(lengths),)], "lengths binary").coalesce(1).write.parquet(f"{path}/codebook")
    shared = spark.sparkContext.broadcast(lengths)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, before = codebook(shared.value), 0
        for part in _texts(batches):
            ids = [np.frombuffer(i, width) for i in part.column(1).to_pylist()]
            coded = [book.encode(i) for i in ids]
            sizes = np.array([len(i) for i in ids], np.int64)
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(sizes),
                    pa.array([bits for bits, _ in coded], pa.binary()),
                    pa.array([offsets.astype("<u4").tobytes() for _, offsets in coded], pa.binary()),
                    pa.array(starts),
                ],
                names=["doc_id", "n_tokens", "bits", "checkpoints", "start"],
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    (
        texts.repartitionByRange("doc_id", F.xxhash64("ids"))
        .sortWithinPartitions("doc_id", F.xxhash64("ids"), "ids")
        .mapInArrow(place, f"doc_id {kind}, n_tokens bigint, bits binary, checkpoints binary, start bigint")
        .withColumn("shard", F.spark_partition_id())
        .write.option("compression", "none")
        .parquet(f"{path}/documents")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of a dataset; ids as little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before this one.
    """
    lengths = spark.sparkContext.broadcast(bytes(spark.read.parquet(f"{path}/codebook").first().lengths))
    stored = spark.read.parquet(f"{path}/documents")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = codebook(lengths.value)
        for part in _texts(batches):
            sizes, bits = part.column("n_tokens").to_numpy(), part.column("bits").to_pylist()
            at = np.cumsum([0, *map(len, bits)])[:-1] * 8
            offsets = [np.frombuffer(c, "<u4").astype(np.int64) for c in part.column("checkpoints").to_pylist()]
            segments = [np.minimum(SEGMENT, n - np.arange(0, n, SEGMENT)) for n in sizes]
            ids = book.decode(
                b"".join(bits), np.concatenate([o + a for o, a in zip(offsets, at, strict=True)]), np.concatenate(segments)
            )
            texts = np.split(ids, np.cumsum(sizes)[:-1])
            columns = [part.column(c) for c in ("doc_id", "shard", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([t.astype("<u4").tobytes() for t in texts], pa.binary())],
                names=["doc_id", "shard", "start", "n_tokens", "ids"],
            )

    kind = stored.schema["doc_id"].dataType.simpleString()
    documents = stored.select("doc_id", "shard", "start", "n_tokens", "bits", "checkpoints").mapInArrow(
        decode, f"doc_id {kind}, shard int, start bigint, n_tokens bigint, ids binary"
    )
    # One row per shard, however many documents there are.
    shards = stored.groupBy("shard").agg(F.sum("n_tokens").alias("n")).withColumn(
        "before", F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    )
    return documents.join(F.broadcast(shards.select("shard", "before")), "shard").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids"
    )
