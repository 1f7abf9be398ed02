"""Word shingles and their TF-IDF weights.

A shingle is ``size`` consecutive lowercased words, identified by a 48-bit hash. A shorter text
produces a single shingle of all its words, and texts with no words all produce the empty shingle.

Document frequencies are exact at any corpus size. For a small corpus they are broadcast. A larger
corpus is hash-partitioned into blocks, and each block receives only its own shingles' frequencies.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.arrays import (
    from_binary,
    hash_strings,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
    mix64,
    to_binary,
)
from clickrank.llm.texts import TEXT, Words, sanitize_text
from clickrank.llm.workers import map_partitions, prepare_workers

MAX_COMMON_SHINGLES = 8_000_000

FREQUENCIES = "frequencies"

# Each task aggregates shingle counts for about this much text. Also the target block size.
TEXT_BYTES_PER_RANGE = 12 << 20

# A 64-bit word packs a hash together with either a count or the text's index within its batch.
_HASH_BITS, _SPARE_BITS = 48, 16
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_TEXT_BYTES_PER_BATCH = 1 << 20


class WeightedSet(NamedTuple):
    """The distinct shingle hashes of one text in ascending order, with their weights."""

    hashes: np.ndarray
    weights: np.ndarray

    def jaccard(self, other: "WeightedSet") -> float:
        """Return the weighted Jaccard similarity: sum of min weights over sum of max weights."""
        indices = np.minimum(
            np.searchsorted(other.hashes, self.hashes), len(other.hashes) - 1
        )
        other_weights = other.weights[indices] * (other.hashes[indices] == self.hashes)
        intersection = np.minimum(self.weights, other_weights).sum()
        return intersection / (self.weights.sum() + other.weights.sum() - intersection)


class TextShingles(NamedTuple):
    """The distinct shingle hashes of one text in ascending order, with their weights and counts.

    ``shareable`` is the total count of the shingles that also occur in another document.
    """

    hashes: np.ndarray
    weights: np.ndarray
    counts: np.ndarray
    shareable: int

    @property
    def weighted(self) -> WeightedSet:
        """The shingles with TF-IDF weights."""
        return WeightedSet(self.hashes, self.weights)

    @property
    def unweighted(self) -> WeightedSet:
        """The shingles with raw counts as weights."""
        return WeightedSet(self.hashes, self.counts)


def _iter_shingle_counts(
    texts: pa.Array, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield per-text distinct hashes, their counts and text offsets for each slice of ``texts``."""
    for start in range(0, len(texts), 1 << _SPARE_BITS):
        words = Words.of(texts.slice(start, 1 << _SPARE_BITS))
        word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.codes]
        padding = np.maximum(size - np.diff(words.offsets), 0)
        lengths = np.diff(words.offsets) + padding
        word_hashes = np.insert(word_hashes, np.repeat(words.offsets[1:], padding), 0)
        windows = np.zeros(len(word_hashes) - size + 1, np.uint64)
        for i in range(size):
            windows = windows * _ODD_MULTIPLIER + word_hashes[i : i + len(windows)]
        hashes = mix64(
            windows[ranges(lengths_to_offsets(lengths)[:-1], lengths - size + 1)]
        )
        offsets = lengths_to_offsets(lengths - size + 1)
        keys = np.sort(
            offsets_to_parent_indices(offsets).astype(np.uint64) << _HASH_BITS
            | hashes >> _SPARE_BITS
        )
        runs = run_offsets(keys)
        yield keys[runs[:-1]] & (1 << _HASH_BITS) - 1, np.diff(runs), np.searchsorted(
            runs, offsets
        )


def _sum_counts(entries: list[np.ndarray], earlier: pa.Table | None) -> pa.Table:
    """Sum packed ``(hash, count - 1)`` entries by hash and merge with the ``earlier`` totals."""
    sorted_entries = np.sort(np.concatenate(entries))
    hashes = sorted_entries >> _SPARE_BITS
    counts = (sorted_entries & (1 << _SPARE_BITS) - 1) + 1
    run_starts = run_offsets(hashes)[:-1]
    columns = [
        hashes[run_starts].view(np.int64),
        np.add.reduceat(counts, run_starts).view(np.int64),
    ]
    totals = pa.table(columns, ["shingle", "documents"])
    if earlier is None:
        return totals
    grouped = pa.concat_tables([earlier, totals]).group_by("shingle", use_threads=False)
    return grouped.aggregate([("documents", "sum")]).rename_columns(totals.column_names)


def find_frequent_shingles(
    docs: DataFrame, size: int, threshold: int, n_ranges: int
) -> DataFrame:
    """Return each ``shingle`` in more than ``threshold`` documents, with its exact document count.

    Counts are pre-aggregated per batch and emitted as one packed row per hash range, so a shingle
    is shuffled as eight bytes, and only once per batch regardless of its frequency.
    """
    range_width = -(-(1 << _HASH_BITS) // n_ranges)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_hashes, _, _ in _iter_shingle_counts(batch[TEXT], size):
                hashes, counts = np.unique(doc_hashes, return_counts=True)
                entries = hashes << _SPARE_BITS | (counts - 1).astype(np.uint64)
                range_ids = (hashes // range_width).view(np.int64)
                runs = run_offsets(range_ids)
                columns = [range_ids[runs[:-1]], to_binary(entries, runs)]
                yield pa.record_batch(columns, ["range", "entries"])

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, totals = [], None
        for batch in batches:
            if sum(part.nbytes for part in entries) > 4 * TEXT_BYTES_PER_RANGE:
                entries, totals = [], _sum_counts(entries, totals)
            entries.append(from_binary(batch["entries"])[0].view(np.uint64))
        totals = _sum_counts(entries, totals)
        yield from totals.filter(
            pc.greater(totals["documents"], threshold)
        ).to_batches()

    partial_counts = map_partitions(
        docs.select(sanitize_text()), count_shingles, "range long, entries binary"
    )
    return partial_counts.groupBy("range").applyInArrow(
        merge_counts, "shingle long, documents long"
    )


def _compress_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns with zstd, grouping bytes by significance first."""
    words = np.stack([column.astype("<u8", copy=False) for column in columns], axis=1)
    byte_planes = words.view(np.uint8).T.tobytes()
    return len(words).to_bytes(4, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _decompress_columns(packed: bytes, columns: int) -> np.ndarray:
    """Invert ``_compress_columns``, returning a matrix with one row per original column."""
    length = int.from_bytes(packed[:4], "little")
    byte_planes = np.frombuffer(
        pa.decompress(packed[4:], 8 * columns * length, "zstd"), np.uint8
    )
    return byte_planes.reshape(8 * columns, length).T.copy().view("<u8").T


class _SharedShingleFrequencies:
    """Document frequency lookup for shingles that occur in multiple documents."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        order = np.argsort(hashes)
        sentinel = np.uint64(1 << _HASH_BITS)
        self._hashes = np.append(hashes[order].astype(np.uint64), sentinel)
        self._counts = np.append(counts[order].astype(np.int64), 1)

    def frequencies(self, hashes: np.ndarray) -> np.ndarray:
        """Return each shingle's document frequency, defaulting to 1 if it is not in the lookup."""
        indices = np.searchsorted(self._hashes, hashes)
        return np.where(self._hashes[indices] == hashes, self._counts[indices], 1)


def _split_into_batches(block: pa.Table) -> Iterator[pa.RecordBatch]:
    """Split a block of documents into batches to keep intermediate arrays small."""
    byte_offsets = lengths_to_offsets(pc.binary_length(block[TEXT]).to_numpy())[:-1]
    for start, end in pairwise(run_offsets(byte_offsets // _TEXT_BYTES_PER_BATCH)):
        yield from block.slice(start, end - start).combine_chunks().to_batches()


def _find_shared_shingles_by_block(
    docs: DataFrame, size: int, n_ranges: int
) -> DataFrame:
    """Return packed ``entries`` per ``block``: its shared shingles and their document frequencies.

    A shingle is shared if it occurs in multiple documents. Per-block counts are summed by hash
    range, and the totals are keyed by block again. Regardless of its frequency, a shingle is
    shuffled at most once per block in each direction.
    """
    range_width = -(-(1 << _HASH_BITS) // n_ranges)

    def count_shingles(block: pa.Table) -> pa.Table:
        doc_hashes = [
            chunk
            for batch in _split_into_batches(block)
            for chunk, _, _ in _iter_shingle_counts(batch[TEXT], size)
        ]
        hashes, counts = np.unique(np.concatenate(doc_hashes), return_counts=True)
        range_ids = (hashes // range_width).view(np.int64)
        runs = run_offsets(range_ids)
        entries = [
            _compress_columns(hashes[start:end], counts[start:end])
            for start, end in pairwise(runs)
        ]
        columns = [
            range_ids[runs[:-1]],
            pa.repeat(block["block"][0], len(entries)),
            entries,
        ]
        return pa.table(columns, ["range", "block", "entries"])

    def merge_counts(range_counts: pa.Table) -> pa.Table:
        parts = [
            _decompress_columns(packed.as_py(), 2) for packed in range_counts["entries"]
        ]
        sorted_hashes = np.concatenate([hashes for hashes, _ in parts])
        sorted_hashes.sort()
        shared_across_blocks = sorted_hashes[1:][
            sorted_hashes[1:] == sorted_hashes[:-1]
        ]
        shared_within_blocks = [hashes[counts > 1] for hashes, counts in parts]
        sentinel = np.array([1 << _HASH_BITS], np.uint64)
        shared = np.sort(
            np.concatenate([shared_across_blocks, *shared_within_blocks, sentinel])
        )
        shared = shared[run_offsets(shared)[:-1]]
        totals = np.zeros(len(shared), np.uint64)
        indices_by_block = []
        for hashes, counts in parts:
            indices = np.searchsorted(shared, hashes)
            is_shared = shared[indices] == hashes
            indices_by_block.append(indices[is_shared])
            totals[indices_by_block[-1]] += counts[is_shared]
        entries = [
            _compress_columns(shared[indices], totals[indices])
            for indices in indices_by_block
        ]
        return pa.table([range_counts["block"], entries], ["block", "entries"])

    prepare_workers(docs.sparkSession)
    partial_counts = docs.groupBy("block").applyInArrow(
        count_shingles, "range long, block long, entries binary"
    )
    return partial_counts.groupBy("range").applyInArrow(
        merge_counts, "block long, entries binary"
    )


@dataclass(frozen=True)
class ShingleWeights:
    """TF-IDF weighting: a shingle's count in the text times ``1 + ln((1 + N) / (1 + df))``.

    ``df`` is the shingle's exact document frequency in a corpus of ``N`` documents.

    The IDF is floored at ``least_weight`` times that of a unique shingle. Otherwise a text
    duplicated across a third of the corpus would get such low weights that a few edits would stop
    its copies from matching as near-duplicates.
    """

    size: int
    documents: int
    text_bytes: int
    is_small: bool
    least_weight: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        size: int,
        max_common: int = MAX_COMMON_SHINGLES,
        least_weight: float = 0.0,
    ) -> "ShingleWeights":
        """Compute the document count and total text size of the corpus.

        A corpus is small if its size guarantees at most ``max_common`` shingles that occur in
        multiple documents. This only selects how frequencies are distributed (broadcast or
        shuffle) and does not affect the weights.
        """
        stats = docs.agg(F.count("*"), F.zeroifnull(F.sum(F.octet_length(TEXT))))
        n_docs, text_bytes = stats.first()
        max_shingles = n_docs + text_bytes / 2
        return cls(
            size, n_docs, text_bytes, max_shingles / 2 <= max_common, least_weight
        )

    def _rarity(self, frequencies: np.ndarray | int) -> np.ndarray:
        return 1 + np.log((1 + self.documents) / (1 + frequencies))

    def _weights(self, counts: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        return counts * np.maximum(
            self._rarity(frequencies), self.least_weight * self._rarity(1)
        )

    def _map_batches(
        self,
        docs: DataFrame,
        batch_fn: Callable[[pa.RecordBatch, _SharedShingleFrequencies], pa.RecordBatch],
        columns: str,
    ) -> DataFrame:
        """Call ``batch_fn`` on each batch with a frequency lookup covering all its shingles."""
        spark = docs.sparkSession
        n_ranges = 1 + self.text_bytes // TEXT_BYTES_PER_RANGE
        if self.is_small:
            shared = find_frequent_shingles(docs, self.size, 1, n_ranges).toArrow()
            lookup_bc = spark.sparkContext.broadcast(
                _SharedShingleFrequencies(*(column.to_numpy() for column in shared))
            )
            return map_partitions(
                docs,
                lambda batches: (batch_fn(batch, lookup_bc.value) for batch in batches),
                columns,
            )

        def process_block(block: pa.Table, frequencies: pa.Table) -> pa.Table:
            parts = [
                _decompress_columns(packed.as_py(), 2)
                for packed in frequencies["entries"]
            ]
            lookup = _SharedShingleFrequencies(*np.concatenate(parts, axis=1))
            return pa.Table.from_batches(
                [batch_fn(batch, lookup) for batch in _split_into_batches(block)]
            )

        n_blocks = max(n_ranges, int(spark.conf.get("spark.sql.shuffle.partitions")))
        # Hash the row's values so that block assignment is deterministic across task retries.
        partitioned = docs.withColumn(
            "block", F.pmod(F.xxhash64(*docs.columns), F.lit(n_blocks))
        )
        block_frequencies = _find_shared_shingles_by_block(
            partitioned, self.size, n_blocks
        )
        return (
            partitioned.groupBy("block")
            .cogroup(block_frequencies.groupBy("block"))
            .applyInArrow(process_block, columns)
        )

    def sketch(
        self, docs: DataFrame, sketch_fn: Callable[[WeightedSet], np.ndarray]
    ) -> DataFrame:
        """Replace the fitted corpus's text column with ``sketch`` and ``frequencies`` columns.

        The sketch is the serialized result of ``sketch_fn`` on the text's weighted shingles. The
        frequencies let ``weigh`` recompute the same weights from the text downstream.
        """
        passthrough_fields = docs.drop(TEXT).dtypes
        names = [name for name, _ in passthrough_fields]

        def sketch_batch(
            batch: pa.RecordBatch, lookup: _SharedShingleFrequencies
        ) -> pa.RecordBatch:
            encoded = batch[TEXT].dictionary_encode()
            sketches = []
            packed = []
            for hashes, counts, offsets in _iter_shingle_counts(
                encoded.dictionary, self.size
            ):
                frequencies = lookup.frequencies(hashes)
                weights = self._weights(counts, frequencies)
                for start, end in pairwise(offsets.tolist()):
                    weighted = WeightedSet(hashes[start:end], weights[start:end])
                    sketches.append(sketch_fn(weighted).tobytes())
                    packed.append(_compress_columns(frequencies[start:end]))
            new_columns = (
                pa.array(values, pa.binary()).take(encoded.indices)
                for values in (sketches, packed)
            )
            passthrough = batch.select(names).columns
            return pa.record_batch(
                [*passthrough, *new_columns], [*names, "sketch", FREQUENCIES]
            )

        output_fields = [
            *passthrough_fields,
            ("sketch", "binary"),
            (FREQUENCIES, "binary"),
        ]
        return self._map_batches(
            docs, sketch_batch, ", ".join(map(" ".join, output_fields))
        )

    def weigh(self, texts: pa.Array, frequencies: pa.Array) -> Iterator[TextShingles]:
        """Yield each text's weighted shingles, using the ``frequencies`` computed by ``sketch``."""
        packed = iter(frequencies.to_pylist())
        for hashes, counts, offsets in _iter_shingle_counts(texts, self.size):
            for start, end in pairwise(offsets.tolist()):
                term_freqs = counts[start:end]
                doc_freqs = _decompress_columns(next(packed), 1)[0]
                weights = self._weights(term_freqs, doc_freqs)
                yield TextShingles(
                    hashes[start:end],
                    weights,
                    term_freqs,
                    term_freqs[doc_freqs > 1].sum(),
                )
