"""Read and write a tokenized corpus as binary Simple-8b shards, sorted by ascending ``doc_id``.

``<path>/shards`` holds the shard files. ``<path>/index`` is a Parquet table with one row per
shard: its ``file`` name, ``n_docs``, ``n_tokens`` and ``start``, the total token count of all
preceding shards. ``Shard.from_bytes`` reads a shard without Spark. File layout (little-endian)::

    header            magic "S8B1", then 32 bits each: tokens per block, bytes per escape,
                      document count, word count, escape count; then 64 bits: shard sort key
    words             64 bits each
    doc_ids           64 bits each, signed
    document offsets  64 bits each: token offset of each document, then the token count
    word offsets      32 bits each: word offset of each block, then the word count
    escape offsets    32 bits each: escape offset of each block, then the escape count
    escapes           16 or 32 bits each
    trailing line feed
"""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.errors import InputError
from clickrank.llm import simple8b
from clickrank.llm.arrays import lengths_to_offsets, run_offsets, to_binary
from clickrank.llm.texts import DOC_ID, TEXT, doc_id, sanitize_text
from clickrank.llm.tokens import TOKEN_TYPE, DocumentTokenizer
from clickrank.llm.workers import map_partitions
from clickrank.operators.lookup import look_up
from clickrank.operators.ordering import sort_with_salt

SHARD_TOKENS = 1 << 23

# Tokens encoded or decoded per chunk, a multiple of the block size. Bounds intermediate arrays.
CHUNK_TOKENS = 256 * simple8b.BLOCK_VALUES

_MAGIC = b"S8B1"
_HEADER = struct.Struct("<4s5Iq")

# A shard's sort key is its partition ID followed by this many bits for its sequence number.
_FILE_NUMBER_BITS = 32


class Shard(NamedTuple):
    """One file of complete documents. ``doc_offsets`` marks their token boundaries in ``coded``."""

    sort_key: int
    doc_ids: np.ndarray
    doc_offsets: np.ndarray
    coded: simple8b.EncodedValues

    def to_bytes(self) -> bytes:
        """Serialize the shard, excluding the trailing line feed."""
        encoded = self.coded
        escape_bytes = 2 if encoded.escapes.max(initial=0) < 1 << 16 else 4
        counts = (len(self.doc_ids), len(encoded.words), len(encoded.escapes))
        sections = (
            encoded.words.astype("<u8"),
            self.doc_ids.astype("<i8"),
            self.doc_offsets.astype("<i8"),
            encoded.word_offsets.astype("<u4"),
            encoded.escape_offsets.astype("<u4"),
            encoded.escapes.astype(f"<u{escape_bytes}"),
        )
        header = _HEADER.pack(
            _MAGIC, encoded.block_values, escape_bytes, *counts, self.sort_key
        )
        return b"".join([header, *sections])

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a shard as zero-copy views of ``content``, which may be memory-mapped.

        Raises:
            InputError: If the content is not a token file or is truncated.
        """
        if len(content) < _HEADER.size or bytes(content[: len(_MAGIC)]) != _MAGIC:
            raise InputError("This is no Simple-8b token file")
        _, block_values, escape_bytes, n_docs, n_words, n_escapes, sort_key = (
            _HEADER.unpack_from(content)
        )
        position = _HEADER.size

        def read_array(dtype: str, count: int) -> np.ndarray:
            nonlocal position
            start, position = position, position + count * np.dtype(dtype).itemsize
            if position > len(content):
                raise InputError("The token file is cut short")
            return np.frombuffer(content, dtype, count, start)

        words, doc_ids, doc_offsets = (
            read_array("<u8", n_words),
            read_array("<i8", n_docs),
            read_array("<i8", n_docs + 1),
        )
        n_tokens = int(doc_offsets[-1])
        n_offsets = -(-n_tokens // block_values) + 1
        block_offsets = read_array("<u4", n_offsets), read_array("<u4", n_offsets)
        escapes = read_array(f"<u{escape_bytes}", n_escapes)
        encoded = simple8b.EncodedValues(
            n_tokens, block_values, *block_offsets, words, escapes
        )
        return cls(sort_key, doc_ids, doc_offsets, encoded)

    def token_ids(self, start: int, stop: int) -> np.ndarray:
        """Decode the concatenated token IDs of the documents at indices ``[start, stop)``."""
        return simple8b.decode(self.coded, *self.doc_offsets[[start, stop]].tolist())


def _encode_in_chunks(ids: np.ndarray) -> simple8b.EncodedValues:
    chunks = [
        simple8b.encode(ids[i : i + CHUNK_TOKENS])
        for i in range(0, len(ids), CHUNK_TOKENS)
    ]
    return simple8b.EncodedValues(
        len(ids),
        simple8b.BLOCK_VALUES,
        lengths_to_offsets(
            np.concatenate([np.diff(chunk.word_offsets) for chunk in chunks])
        ),
        lengths_to_offsets(
            np.concatenate([np.diff(chunk.escape_offsets) for chunk in chunks])
        ),
        np.concatenate([chunk.words for chunk in chunks]),
        np.concatenate([chunk.escapes for chunk in chunks]),
    )


def _group_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: DocumentTokenizer, shard_tokens: int
) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Tokenize and group documents, flushing each group once it reaches ``shard_tokens``."""
    documents, n_tokens = [], 0
    for batch in batches:
        ids, offsets = tokenizer.encode(batch[TEXT])
        for document_id, token_ids in zip(
            batch[DOC_ID].to_pylist(), np.split(ids, offsets[1:-1])
        ):
            documents.append((document_id, token_ids))
            n_tokens += len(token_ids)
            if n_tokens >= shard_tokens:
                yield documents
                documents, n_tokens = [], 0
    if documents:
        yield documents


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    shards_df = spark.read.format("binaryFile").load(f"{path}/shards")
    return shards_df.select(F.substring_index("path", "/", -1).alias("file"), "content")


def _deserialize_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Shard]]:
    for batch in batches:
        for file, content in zip(batch["file"].to_pylist(), batch["content"]):
            yield file, Shard.from_bytes(content.as_py())


def _index_shards(spark: SparkSession, path: str) -> DataFrame:
    """Index the committed shards. The unpartitioned window only gets one small row per shard."""

    def extract_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, shard in _deserialize_shards(batches):
            counts = {"n_docs": len(shard.doc_ids), "n_tokens": shard.coded.count}
            yield pa.RecordBatch.from_pylist(
                [{"file": file, "sort_key": shard.sort_key, **counts}]
            )

    schema = "file string, sort_key long, n_docs long, n_tokens long"
    metadata_df = map_partitions(_read_shards(spark, path), extract_metadata, schema)
    start = F.sum("n_tokens").over(Window.orderBy("sort_key")) - F.col("n_tokens")
    return metadata_df.select("file", "n_docs", "n_tokens", start.alias("start"))


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer: DocumentTokenizer,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize ``docs_df`` and write the shards and index to ``path``, which must be unused.

    A shard is closed after the document that brings it to ``shard_tokens`` tokens, so documents
    never span shards. Null or empty text is encoded as just the end-of-document token. Rows with
    a duplicate ``doc_id`` are all written, ordered by text hash. Rows with a null ``doc_id`` cannot
    be ordered and are dropped. Empty input produces an empty index.
    """
    spark = docs_df.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_key = TaskContext.get().partitionId() << _FILE_NUMBER_BITS
        groups = _group_documents(batches, broadcast_tokenizer.value, shard_tokens)
        for sort_key, documents in enumerate(groups, first_key):
            doc_ids, ids = zip(*documents)
            offsets = lengths_to_offsets(list(map(len, ids)))
            encoded = _encode_in_chunks(np.concatenate(ids))
            shard = Shard(sort_key, np.array(doc_ids), offsets, encoded)
            yield pa.record_batch({"content": [shard.to_bytes()]})

    # Sort before tokenizing so that the sort's sampling pass does not repeat the tokenization.
    texts_df = docs_df.select(doc_id(), sanitize_text()).filter(F.isnotnull(DOC_ID))
    sorted_df = sort_with_salt(texts_df, [DOC_ID, F.xxhash64(TEXT)])
    shards_df = map_partitions(sorted_df, encode_shards, "content binary")
    # The text writer copies bytes unchanged, and commits a task's files only if the task succeeds.
    writer = shards_df.select(F.col("content").cast("string")).write
    writer.options(maxRecordsPerFile=1, compression="none").text(
        f"{path}/shards", lineSep="\n"
    )
    _index_shards(spark, path).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's token offset in the corpus. ``token_ids`` is a binary column of
    little-endian unsigned 32-bit integers.
    """

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, shard in _deserialize_shards(batches):
            chunk_bounds = run_offsets(shard.doc_offsets[:-1] // CHUNK_TOKENS).tolist()
            for start, stop in zip(chunk_bounds, chunk_bounds[1:]):
                offsets = shard.doc_offsets[start : stop + 1]
                ids = shard.token_ids(start, stop).astype(TOKEN_TYPE, copy=False)
                yield pa.record_batch(
                    {
                        "file": pa.repeat(file, stop - start),
                        DOC_ID: shard.doc_ids[start:stop],
                        "offset": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": to_binary(ids, offsets - offsets[0]),
                    }
                )

    schema = f"file string, {DOC_ID} long, offset long, n_tokens long, token_ids binary"
    docs_df = map_partitions(_read_shards(spark, path), decode_shards, schema)
    index_df = spark.read.parquet(f"{path}/index").select("file", "start")
    global_offset = (F.col("start") + F.col("offset")).alias("start")
    return look_up(docs_df, index_df, ["file"]).select(
        DOC_ID, global_offset, "n_tokens", "token_ids"
    )
