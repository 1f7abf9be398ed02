"""Pack tokenized documents into training sequences using bounded-space best-fit bin packing.

Each partition streams its documents through a fixed number of open windows, or bins (Csirik and
Johnson, "Bounded space on-line bin packing: best is better than first"). A piece goes into the
window with the tightest fit. If it fits in none, the fullest window is emitted to make room for a
new one. Only the windows still open at the end of a partition are shuffled, to be merged with those
of a few other partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clickrank.errors import InputError
from clickrank.llm.texts import DOC_ID, TEXT, doc_id, sanitize_text
from clickrank.llm.tokens import TOKEN_TYPE, DocumentTokenizer
from clickrank.llm.workers import map_partitions
from clickrank.runtime.scratch import store

# Number of partitions whose open windows are merged in one task.
MERGED_PARTITIONS = 4

# A sequence id is the partition id followed by a per-partition counter of this many bits.
_SEQUENCE_BITS = 32

_INTEGER_COLUMNS = (DOC_ID, "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _INTEGER_COLUMNS),
        ("token_ids", pa.binary()),
        ("open", pa.bool_()),
    ]
)
_get_remaining_capacity = attrgetter("room")


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at position ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder, which may be empty."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


@dataclass
class Window:
    """A sequence being packed, with a remaining capacity of ``room`` tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def fill(self, piece: Piece) -> Piece:
        """Append as much of ``piece`` as fits and return the remainder."""
        head, remainder = piece.cut(self.room)
        self.pieces.append(head)
        self.room -= len(head.ids)
        return remainder


@dataclass
class BestFitPacker:
    """Best-fit packer with up to ``max_open`` windows of ``capacity`` tokens, fullest first."""

    capacity: int
    max_open: int
    windows: list[Window] = field(default_factory=list)

    def add(self, piece: Piece) -> Iterator[Window]:
        """Pack a piece, splitting it only if it exceeds the capacity, and yield closed windows."""
        while len(piece.ids):
            best_idx = bisect_left(
                self.windows, len(piece.ids), key=_get_remaining_capacity
            )
            window = (
                self.windows.pop(best_idx)
                if best_idx < len(self.windows)
                else Window(self.capacity)
            )
            piece = window.fill(piece)
            if not window.room:
                yield window
                continue
            if len(self.windows) == self.max_open:
                yield self.windows.pop(0)
            insort(self.windows, window, key=_get_remaining_capacity)


def compact_windows(windows: Iterable[Window], capacity: int) -> list[Window]:
    """Repack the tokens into the minimum number of windows.

    The emptiest windows are evicted and their pieces are packed into the others by best-fit
    decreasing. A piece that fits nowhere is split across the windows with the most free capacity.
    """
    retained = sorted(windows, key=_get_remaining_capacity)
    evicted = [
        retained.pop()
        for _ in range(sum(map(_get_remaining_capacity, retained)) // capacity)
    ]
    unassigned = [piece for window in evicted for piece in window.pieces]
    for piece in sorted(unassigned, key=lambda piece: -len(piece.ids)):
        while len(piece.ids):
            window = retained.pop(
                min(
                    bisect_left(retained, len(piece.ids), key=_get_remaining_capacity),
                    len(retained) - 1,
                )
            )
            piece = window.fill(piece)
            insort(retained, window, key=_get_remaining_capacity)
    return retained


def _to_rows(
    windows: list[Window], sequence_ids: Iterable[int], is_open: bool
) -> pa.RecordBatch:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for document_id, doc_tokens, start, ids in window.pieces:
            metadata = (document_id, start, len(ids), doc_tokens, sequence_id, offset)
            rows.append((*metadata, ids.tobytes(), is_open))
            offset += len(ids)
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PIECE_SCHEMA)))


def _to_windows(rows: pa.Table, capacity: int) -> dict[int, Window]:
    sorted_rows = sorted(rows.to_pylist(), key=itemgetter("sequence_id", "offset"))
    windows = {}
    for sequence_id, pieces in groupby(sorted_rows, itemgetter("sequence_id")):
        window = windows[sequence_id] = Window(capacity)
        for row in pieces:
            ids = np.frombuffer(row["token_ids"], TOKEN_TYPE)
            window.fill(Piece(row[DOC_ID], row["doc_tokens"], row["start"], ids))
    return windows


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = 4096,
    open_windows: int = 64,
) -> DataFrame:
    """Tokenize ``docs`` and pack each token into exactly one sequence of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` (pieces are contiguous), and its
    ``token_ids`` as little-endian unsigned 32-bit integers. Sequence ids are unique but not
    consecutive. Which documents share a sequence depends on the partitioning and order of ``docs``.

    A null or empty text yields only the end-of-document token, and a long text fills whole
    sequences. Duplicate rows and null ids are packed like any other. Empty input yields no pieces.
    """
    if min(capacity, open_windows) < 1:
        raise InputError("capacity and open_windows must be at least 1")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, open_windows)
        sequence_ids = count(TaskContext.get().partitionId() << _SEQUENCE_BITS)
        for batch in batches:
            ids, offsets = broadcast_tokenizer.value.encode(batch[TEXT])
            closed = []
            for document_id, token_ids in zip(
                batch[DOC_ID].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                # Copy, since a view held by an open window would keep the whole batch in memory.
                closed += packer.add(
                    Piece(document_id, len(token_ids), 0, token_ids.copy())
                )
            yield _to_rows(closed, sequence_ids, is_open=False)
        yield _to_rows(packer.windows, sequence_ids, is_open=True)

    def merge_open_windows(rows: pa.Table) -> pa.Table:
        windows = _to_windows(rows, capacity)
        merged = compact_windows(windows.values(), capacity)
        return pa.table(_to_rows(merged, windows.keys(), is_open=False))

    schema = from_arrow_schema(_PIECE_SCHEMA).toDDL()
    pieces = store(
        map_partitions(docs.select(doc_id(), sanitize_text()), pack_partition, schema),
        "pieces",
    )
    group_key = F.floor(F.shiftright("sequence_id", _SEQUENCE_BITS) / MERGED_PARTITIONS)
    open_groups = pieces.where("open").withColumn("group", group_key).groupBy("group")
    return (
        pieces.where(~F.col("open"))
        .union(open_groups.applyInArrow(merge_open_windows, schema))
        .drop("open")
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``offsets`` and ``token_ids``.

    ``offsets`` lists the start of each piece, for attention masks. Sequences are padded to
    ``capacity`` unless their length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(np.array(pad_id, TOKEN_TYPE).tobytes())
    padded = F.rpad(
        token_ids, (padded_length * TOKEN_TYPE.itemsize).cast("int"), padding
    )
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select(
        "sequence_id", "n_tokens", offsets, padded.alias("token_ids")
    )
