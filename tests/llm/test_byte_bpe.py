"""Tests for byte-level BPE, using the pre-tokenization regex and tiktoken as references."""

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickrank.errors import InputError
from clickrank.llm.arrays import from_binary, to_binary
from clickrank.llm.byte_bpe import BytePairCodec, decode_ids, decode_span, encode_texts
from clickrank.llm.pretokenizer import piece_offsets
from clickrank.llm.queries import BYTE_VOCABULARY
from clickrank.llm.tokens import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import physical_plan, table

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARACTERS = st.sampled_from(
    [*"''''strevmldS  \n\t1½.é漢🙂\u00a0\x1c\x85\x00"]
)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.text(EDGE_CASE_CHARACTERS)))
def test_pretokenizer_matches_reference_regex(texts):
    content, offsets = from_binary(pa.array(texts, pa.string()))
    pieces = (
        to_binary(content, piece_offsets(content, offsets))
        .cast(pa.string())
        .to_pylist()
    )
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


@settings(deadline=None, database=None)
@given(
    texts=st.lists(st.text() | st.text("ab", min_size=50) | st.text(" =", min_size=50))
)
def test_token_ids_match_tiktoken(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string())).field("token_ids")
    assert ids.to_pylist() == list(map(library.encode_ordinary, texts))


def test_round_trip_preserves_bytes_and_offsets(spark, codec, library):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "token_ids", "decoded", "other"
    )
    decoded_df = decode_ids(encode_texts(docs, codec), codec)
    rows = collect_by_id(decoded_df.withColumn("span", decode_span(F.lit(1), F.lit(4))))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        row, ids = rows[doc_id], library.encode_ordinary(text or "")
        assert (row.token_ids, row.decoded, row.other) == (
            ids,
            (text or "").encode(),
            "clash",
        )
        ends = [*row.token_offsets[1:], len(row.decoded)]
        tokens = [row.decoded[start:end] for start, end in zip(row.token_offsets, ends)]
        assert tokens == library.decode_tokens_bytes(ids)
        assert row.span == library.decode_bytes(ids[1:4])


def test_malformed_utf8_becomes_replacement_character(spark, codec):
    # The input is deliberately invalid UTF-8.
    docs = spark.sql("SELECT CAST(unhex('61ff62') AS string) AS text")
    decoded_df = decode_ids(encode_texts(docs, codec), codec)
    assert decoded_df.select("decoded").first()[0].decode() == "a\ufffdb"
    assert "Exchange" not in physical_plan(decoded_df)


def test_unknown_and_null_ids_decode_to_null(spark, codec):
    id_lists = [None, [], [64, 65], [64, None], [-1], [10**6]]
    df = decode_ids(
        table(spark, enumerate(id_lists), "doc_id long, token_ids array<int>"), codec
    )
    assert [row.decoded for row in sorted(df.collect())] == [
        None,
        b"",
        b"ab",
        None,
        None,
        None,
    ]


def test_empty_table(spark, codec):
    assert decode_ids(encode_texts(documents(spark, []), codec), codec).collect() == []


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(InputError, match="256"):
        BytePairCodec({b"a": 0})
