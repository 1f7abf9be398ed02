"""Simple-8b encoding of unsigned 32-bit integers (Anh and Moffat, 2010), with escapes and blocks.

The top four bits of a 64-bit word select how many equal-width slots the other 60 bits hold, with
the first value in the lowest bits. An all-ones slot is an escape: its value is the next entry in a
separate list, so that one large id does not widen the neighbouring slots.

Words never span blocks, and the offsets of each block's first word and first escape are stored.
This lets encoding be vectorized across blocks, and any range of blocks be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from clickrank.llm.arrays import lengths_to_offsets

# Slots per word and bits per slot for the 16 selectors. The first two encode runs of zeros.
SLOT_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SLOT_BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
PAYLOAD_BITS = 60

BLOCK_VALUES = 1024

# Escaping values wider than this ensures that every full word holds at least four values.
ESCAPE_BITS = 15

_NEVER_FITS = 255


class EncodedValues(NamedTuple):
    """``count`` encoded values. Both offset arrays have one entry per block plus an end offset."""

    count: int
    block_values: int
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def _densest_selectors(widths: np.ndarray, block_size: int) -> np.ndarray:
    """Return the selector that packs the most values from each position, within its block."""
    padded = np.pad(widths, (0, -len(widths) % block_size), constant_values=_NEVER_FITS)
    max_widths = padded.reshape(-1, block_size)
    selectors = np.full(max_widths.shape, len(SLOT_COUNTS) - 1, np.uint8)
    window_size = 1
    for count, bits in zip(SLOT_COUNTS[-2::-1].tolist(), SLOT_BITS[-2::-1].tolist()):
        step, window_size = count - window_size, count
        max_widths = np.maximum(max_widths[:, :-step], max_widths[:, step:])
        # If a selector fits, every selector with fewer slots also fits.
        selectors[:, : max_widths.shape[1]] -= max_widths <= bits
    return selectors.ravel()


def _word_starts(selectors: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Return the position of each word's first value, advancing all blocks one word at a time."""
    is_start = np.zeros(len(selectors), bool)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + SLOT_COUNTS[selectors[positions]]
        positions, ends = positions[positions < ends], ends[positions < ends]
    return np.flatnonzero(is_start)


def _slots(selector: int) -> tuple[np.ndarray, np.ndarray, np.uint64]:
    """Return a selector's slot indices, bit shifts and all-ones slot mask."""
    slot_indices = np.arange(SLOT_COUNTS[selector])
    bits = int(SLOT_BITS[selector])
    return (
        slot_indices,
        (slot_indices * bits).astype(np.uint64),
        np.uint64((1 << bits) - 1),
    )


def encode(
    values: np.ndarray, block_size: int = BLOCK_VALUES, escape_bits: int = ESCAPE_BITS
) -> EncodedValues:
    """Pack ``values`` greedily, escaping any that need slots wider than ``escape_bits``."""
    values = values.astype(np.uint64)
    # A nonzero value's slot must fit value + 1, because all ones is reserved for escapes.
    widths = np.frexp(values + (values > 0))[1].astype(np.uint8)
    escape_indices = np.flatnonzero(widths > escape_bits)
    escapes = values[escape_indices].astype(np.uint32)
    widths[escape_indices], values[escape_indices] = 1, np.iinfo(np.uint64).max

    block_offsets = np.append(np.arange(0, len(values), block_size), len(values))
    best_selectors = _densest_selectors(widths, block_size)
    starts = _word_starts(best_selectors, block_offsets)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        slot_indices, shifts, mask = _slots(selector)
        slots = values[starts[word_indices] + slot_indices[:, None]] & mask
        words[word_indices] |= np.bitwise_or.reduce(slots << shifts[:, None])
    word_offsets, escape_offsets = (
        np.searchsorted(indices, block_offsets) for indices in (starts, escape_indices)
    )
    return EncodedValues(
        len(values), block_size, word_offsets, escape_offsets, words, escapes
    )


def decode(
    encoded: EncodedValues, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the values in ``[start, stop)``, reading only the blocks that contain them."""
    stop = encoded.count if stop is None else stop
    start_block = start // encoded.block_values
    stop_block = -(-stop // encoded.block_values)
    words = encoded.words[
        encoded.word_offsets[start_block] : encoded.word_offsets[stop_block]
    ]
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(SLOT_COUNTS[selectors])
    values = np.zeros(starts[-1], np.uint32)
    is_escape = np.zeros(starts[-1], bool)
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(SLOT_BITS)) * SLOT_BITS
    ):
        word_indices = np.flatnonzero(selectors == selector)
        slot_indices, shifts, mask = _slots(selector)
        slots = (words[word_indices] >> shifts[:, None]) & mask
        positions = starts[word_indices] + slot_indices[:, None]
        values[positions], is_escape[positions] = slots, slots == mask
    values[is_escape] = encoded.escapes[
        encoded.escape_offsets[start_block] : encoded.escape_offsets[stop_block]
    ]
    base_offset = start_block * encoded.block_values
    return values[start - base_offset : stop - base_offset]
