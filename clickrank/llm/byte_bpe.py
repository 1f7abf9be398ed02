"""Byte-level BPE encoding and decoding, based on a file of merge ranks.

``pretokenizer`` splits each text into pieces. Within a piece, the adjacent token pair whose
concatenated bytes have the lowest rank is merged, leftmost first, until no ranked pair remains.
Each worker encodes a distinct piece once and caches the result. Neither encoding nor decoding
requires a shuffle.
"""

import base64
import heapq
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.errors import InputError
from clickrank.llm.arrays import (
    TokenIdCache,
    from_binary,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    to_binary,
    to_lists,
)
from clickrank.llm.pretokenizer import piece_offsets
from clickrank.llm.texts import TEXT, sanitize_text
from clickrank.llm.workers import make_arrow_udf

TOKEN_IDS = "token_ids"
TOKEN_OFFSETS = "token_offsets"

# Pieces up to this many bytes use the vectorized merge, which is quadratic in piece length.
SHORT_PIECE_BYTES = 64

_NO_RANK = np.iinfo(np.int32).max


@dataclass
class BytePairCodec:
    """A byte-level BPE codec. A token's rank is its id, and every single byte must be a token."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise InputError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes"
            )

    @classmethod
    def from_file(cls, path: str) -> "BytePairCodec":
        """Load a codec from a local file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.ranks,)

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        """Token bytes indexed by id, with null for unused ids."""
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys of all mergeable id pairs and their merged ids, each ending in a sentinel."""
        ranks = self.ranks
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        return tuple(np.array([*merges, (np.iinfo(np.int64).max, _NO_RANK)]).T.copy())

    @cached_property
    def _cache(self) -> TokenIdCache:
        return TokenIdCache(self._merge)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, merged_ids = self._pairs
        lookup_keys = left << 32 | right
        indices = np.searchsorted(keys, lookup_keys)
        return np.where(keys[indices] == lookup_keys, merged_ids[indices], _NO_RANK)

    def _merge_short(self, pieces: pa.Array) -> pa.ListArray:
        """Merge every piece's lowest-ranked pair in each iteration, until no pair can be merged."""
        data, offsets = from_binary(pieces)
        byte_ids = np.array([self.ranks[bytes([byte])] for byte in range(256)])
        # Insert an unmergeable sentinel id before, between and after the pieces.
        ids = np.insert(byte_ids[data], offsets, _NO_RANK)
        ranks = np.append(self._pair_ranks(ids[:-1], ids[1:]), _NO_RANK)
        while len(mergeable := np.flatnonzero(ranks < _NO_RANK)):
            starts = run_offsets(np.cumsum(ids == _NO_RANK)[mergeable])[:-1]
            best = (
                np.minimum.reduceat(ranks[mergeable] << 32 | mergeable, starts)
                & 0xFFFFFFFF
            )
            ids[best] = ranks[best]
            ids = np.delete(ids, best + 1)
            ranks = np.delete(ranks, best + 1)
            best -= np.arange(len(best))
            for left in (best - 1, best):
                ranks[left] = self._pair_ranks(ids[left], ids[left + 1])
        bounds = np.flatnonzero(ids == _NO_RANK)
        return to_lists(
            np.delete(ids, bounds).astype(np.int32), bounds - np.arange(len(bounds))
        )

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one piece of any length, using a min-heap of candidate pairs."""
        end_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap = []

        def push_pair(split: int) -> None:
            if split in start_by_end and split in end_by_start:
                start = start_by_end[split]
                end = end_by_start[split]
                if (rank := self.ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, split, end))

        for split in range(1, len(piece)):
            push_pair(split)
        while heap:
            _, start, split, end = heapq.heappop(heap)
            if end_by_start.get(start) == split and end_by_start.get(split) == end:
                del start_by_end[split], end_by_start[split]
                end_by_start[start], start_by_end[end] = end, start
                push_pair(start)
                push_pair(end)
        return [self.ranks[piece[start:end]] for start, end in end_by_start.items()]

    def _merge(self, pieces: pa.Array) -> pa.ListArray:
        is_long = pc.binary_length(pieces).to_numpy() > SHORT_PIECE_BYTES
        short = self._merge_short(pieces.filter(~is_long))
        long = pa.array(
            map(self._merge_long, pieces.filter(is_long).to_pylist()), short.type
        )
        return pa.concat_arrays([short, long]).take(
            np.argsort(np.argsort(is_long, kind="stable"))
        )

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Encode each text into token ids and each token's starting byte offset in that text."""
        data, text_offsets = from_binary(texts)
        piece_bounds = piece_offsets(data, text_offsets)
        ids, id_offsets = self._cache.look_up(to_binary(data, piece_bounds))
        offsets = id_offsets[np.searchsorted(piece_bounds, text_offsets)]
        lengths = pc.binary_length(self._tokens).take(ids).to_numpy()
        starts = lengths_to_offsets(lengths)[:-1] - np.repeat(
            text_offsets[:-1], np.diff(offsets)
        )
        columns = [to_lists(ids, offsets), to_lists(starts.astype(np.int32), offsets)]
        return pa.StructArray.from_arrays(columns, [TOKEN_IDS, TOKEN_OFFSETS])

    def decode(self, id_lists: pa.Array) -> pa.BinaryArray:
        """Decode each id list to bytes, or null if the list is null or has a null or unknown id."""
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        data, token_offsets = from_binary(tokens.fill_null(b""))
        is_invalid = id_lists.is_null().to_numpy(zero_copy_only=False)
        if tokens.null_count:
            is_invalid[
                offsets_to_parent_indices(offsets)[
                    tokens.is_null().to_numpy(zero_copy_only=False)
                ]
            ] = True
        return pc.if_else(is_invalid, None, to_binary(data, token_offsets[offsets]))


def encode_text_column(
    spark: SparkSession, codec: Broadcast, text_col: str = TEXT
) -> Column:
    """Encode text with a broadcast codec into a struct of ``token_ids`` and ``token_offsets``.

    An Arrow UDF whose only input is this column runs in the same worker, which avoids transferring
    the ids out of it.
    """

    def encode(texts: pa.Array) -> pa.Array:
        return codec.value.encode(texts)

    schema = f"{TOKEN_IDS} array<int>, {TOKEN_OFFSETS} array<int>"
    return make_arrow_udf(spark, encode, schema)(sanitize_text(text_col))


def encode_texts(
    df: DataFrame, codec: BytePairCodec, text_col: str = TEXT
) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets`` (each token's starting UTF-8 byte offset).

    Null or empty text produces empty arrays. There are no special tokens and no limit on text or
    piece length. Rows are encoded independently, so duplicate rows are preserved.
    """
    spark = df.sparkSession
    encoded = encode_text_column(spark, spark.sparkContext.broadcast(codec), text_col)
    return df.withColumns({name: encoded[name] for name in (TOKEN_IDS, TOKEN_OFFSETS)})


def decode_ids(
    df: DataFrame,
    codec: BytePairCodec,
    ids_col: str = TOKEN_IDS,
    output_col: str = "decoded",
) -> DataFrame:
    """Decode token ids into a binary column, which may contain incomplete UTF-8 characters.

    An empty array decodes to empty bytes. A null array, or one containing a null or unknown id,
    decodes to null.
    """
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)

    def decode(id_lists: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(id_lists)

    return df.withColumn(
        output_col, make_arrow_udf(df.sparkSession, decode, "binary")(ids_col)
    )


def decode_span(first: Column, stop: Column, text_col: str = TEXT) -> Column:
    """Slice the bytes of tokens ``[first, stop)`` from an encoded row's text using their offsets.

    No vocabulary is required. Indices past the last token map to the end of the text.
    """
    data = sanitize_text(text_col).cast("binary")
    start, end = (
        F.coalesce(F.get(TOKEN_OFFSETS, idx), F.length(data)) for idx in (first, stop)
    )
    return data.substr(start + 1, end - start)
