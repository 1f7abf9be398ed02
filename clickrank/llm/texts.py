"""Helpers for sanitizing the corpus text column and splitting it into words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickrank.llm.arrays import lengths_to_offsets

DOC_ID = "doc_id"
TEXT = "text"


def doc_id() -> Column:
    """Return the document id column cast to a 64-bit integer."""
    return F.col(DOC_ID).cast("long").alias(DOC_ID)


def sanitize_text(name: str = TEXT) -> Column:
    """Replace nulls with empty strings and malformed UTF-8 with U+FFFD in a text column."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), lengths_to_offsets(is_word)[parts.offsets.to_numpy()]


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts. ``codes`` index into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts on ASCII whitespace and dictionary-encode the words."""
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)
