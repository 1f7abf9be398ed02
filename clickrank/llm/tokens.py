"""Document tokenization using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clickrank.errors import InputError
from clickrank.llm.arrays import TokenIdCache, from_lists, to_lists
from clickrank.llm.texts import split_words

VOCABULARY_DIR_ENV_VAR = "TOKENIZER_DIR"

# Binary columns of token IDs hold little-endian unsigned 32-bit integers.
TOKEN_TYPE = np.dtype("<u4")

WORDS_PER_CALL = 128
_SENTINEL = "\x01"

# Covers every kind of ASCII whitespace, next to letters, digits, combining marks and punctuation.
_SPACING_SAMPLE = " It's\t12 \u0301e,\nof  the\r\n(ΟΣ)\x0b's\x0c. . x "


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get(VOCABULARY_DIR_ENV_VAR)
    if not directory:
        raise InputError(
            f"Set {VOCABULARY_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(directory, name)


@dataclass
class DocumentTokenizer:
    """Tokenizer that appends ``end_id`` to each text and adds no other special tokens.

    If the vocabulary drops whitespace and never merges across it, a text can be tokenized word by
    word. Each worker then encodes a word once and caches the result, which is several times
    faster and produces the same token IDs.
    """

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "DocumentTokenizer":
        """Load a local vocabulary file, ignoring its truncation and padding settings."""
        definition = json.loads(Path(path).read_bytes()) | {
            "truncation": None,
            "padding": None,
        }
        return cls(json.dumps(definition), end_id)

    def __reduce__(self) -> tuple:
        return type(self), (self.definition, self.end_id)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, so the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _word_cache(self) -> TokenIdCache | None:
        per_word_ids = self._encode_each(_SPACING_SAMPLE.split()).flatten()
        is_cacheable = per_word_ids.equals(
            self._encode_each([_SPACING_SAMPLE]).flatten()
        )
        return TokenIdCache(self._encode_words) if is_cacheable else None

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array([encode([text])[0].ids for text in texts], pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in sentinel-delimited batches, or individually if the split is ambiguous."""
        word_list = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batches = [
            f" {_SENTINEL} ".join([*word_list[start : start + WORDS_PER_CALL], ""])
            for start in range(0, len(word_list), WORDS_PER_CALL)
        ]
        ids, offsets = from_lists(self._encode_each([_SENTINEL, *batches]))
        if (
            offsets[1] != 1
            or len(sentinel_indices := np.flatnonzero(ids == ids[0])) != len(words) + 1
        ):
            return self._encode_each(word_list)
        return to_lists(
            np.delete(ids, sentinel_indices),
            sentinel_indices - np.arange(len(sentinel_indices)),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets delimiting each text."""
        if self._word_cache is None:
            ids, offsets = from_lists(self._encode_each(texts.to_pylist()))
        else:
            words, word_offsets = split_words(texts)
            ids, id_offsets = self._word_cache.look_up(words)
            offsets = id_offsets[word_offsets]
        terminated_ids = np.insert(ids.astype(TOKEN_TYPE), offsets[1:], self.end_id)
        return terminated_ids, offsets + np.arange(len(offsets))
