"""Ragged arrays stored as flat values plus offsets, for vectorized batch processing."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that split ``values`` into runs of equal elements."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric Arrow list array into values and offsets, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length numeric Arrow lists to a float64 matrix with one row per list."""
    return (
        pc.list_flatten(lists).to_numpy().astype(np.float64).reshape(len(lists), width)
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array containing the raw bytes of each list."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must have no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is deterministic across machines."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class TokenIdCache:
    """Caches the token ids of words in flat arrays, limited to roughly ``max_bytes``.

    Each word is hashed to a slot and compared with the word stored there, so a hash collision only
    costs an extra ``encode`` call. The cache is cleared when full.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int = 64 << 20
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._clear()

    def _clear(self) -> None:
        self._slots = np.zeros(self._max_bytes // 8, np.int32)
        self._words = pa.array([b""], pa.binary())
        self._ids = pa.array([[]], pa.list_(pa.int32()))

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``words`` and the per-word offsets."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._clear()
        dict_encoded = words.cast(pa.binary()).dictionary_encode()
        distinct = dict_encoded.dictionary
        slots = hash_strings(distinct) % len(self._slots)
        entries = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(entries), distinct).to_numpy(
            zero_copy_only=False
        )
        if is_miss.any():
            new_words = distinct.filter(is_miss)
            entries[is_miss] = len(self._words) + np.arange(len(new_words))
            self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
            self._slots[slots[is_miss]] = entries[is_miss]
            # Arrow's allocator would otherwise retain the memory of the replaced arrays.
            pa.default_memory_pool().release_unused()
        return from_lists(self._ids.take(entries).take(dict_encoded.indices))
