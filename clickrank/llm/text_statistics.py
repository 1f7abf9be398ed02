"""Language-independent statistical features computed over full texts."""

import string

import numpy as np
import pyarrow as pa

from clickrank.llm.arrays import (
    from_binary,
    hash_strings,
    offsets_to_parent_indices,
    run_offsets,
    mix64,
)
from clickrank.llm.texts import Words

# UTF-8 byte classes. If a byte appears in several classes, the last one takes precedence.
BYTE_CLASSES = {
    "other": range(256),
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": string.punctuation.encode(),
    "stop": b".,;:?'\"()-",
    "space": string.whitespace.encode(),
    "line": b"\n",
}

STATISTICS = (
    "log_words",
    "log_word_bytes",
    "log_line_words",
    "upper_share",
    "digit_share",
    "symbol_share",
    "stop_share",
    "other_share",
    "repeated_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_triple_share",
)

_KEY_BITS = 40


def _count_bytes(texts: pa.Array) -> dict[str, np.ndarray]:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, byte_values in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(byte_values)] = class_id
    content, offsets = from_binary(texts)
    bin_offsets = np.arange(len(texts)) * len(BYTE_CLASSES)
    bins = np.repeat(bin_offsets, np.diff(offsets)) + byte_to_class.take(content)
    counts = np.bincount(bins, minlength=len(texts) * len(BYTE_CLASSES))
    return dict(zip(BYTE_CLASSES, counts.reshape(len(texts), len(BYTE_CLASSES)).T))


def _count_duplicate_hashes(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total and maximum per-hash repeat counts, excluding first occurrences."""
    keys = np.sort(text_ids.astype(np.uint64) << _KEY_BITS | hashes >> 64 - _KEY_BITS)
    runs = run_offsets(keys)
    run_text_ids = text_ids[runs[:-1]]
    repeats = np.diff(runs) - 1
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, run_text_ids, repeats)
    return np.bincount(run_text_ids, repeats, n_texts), max_repeats


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. A text with no words gets all zeros."""
    words = Words.of(texts)
    counts = _count_bytes(texts)
    hashes = hash_strings(words.distinct)[words.codes]
    text_ids = offsets_to_parent_indices(words.offsets)
    n_words = np.diff(words.offsets)
    word_bytes = sum(counts.values()) - counts["space"] - counts["line"]

    repeated_words, top_word_repeats = _count_duplicate_hashes(
        hashes, text_ids, len(texts)
    )
    adjacent_repeats = text_ids[1:][
        (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    is_trigram = text_ids[2:] == text_ids[:-2]
    trigrams = mix64(mix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    repeated_trigrams, _ = _count_duplicate_hashes(
        trigrams[is_trigram], text_ids[2:][is_trigram], len(texts)
    )

    per_word = 1 / np.maximum(n_words, 1)
    per_byte = 1 / np.maximum(word_bytes, 1)
    columns = {
        "log_words": np.log1p(n_words),
        "log_word_bytes": np.log1p(word_bytes * per_word),
        "log_line_words": np.log1p(n_words / (1 + counts["line"])),
        **{f"{name}_share": count * per_byte for name, count in counts.items()},
        "repeated_word_share": repeated_words * per_word,
        "top_word_share": top_word_repeats * per_word,
        "stutter_share": np.bincount(adjacent_repeats, minlength=len(texts)) * per_word,
        "repeated_triple_share": repeated_trigrams * per_word,
    }
    return np.column_stack([columns[name] for name in STATISTICS])
