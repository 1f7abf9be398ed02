"""Tests for per-word tokenization, Simple-8b encoding and the token files that use both."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickrank.errors import InputError
from clickrank.llm import simple8b
from clickrank.llm.arrays import TokenIdCache
from clickrank.llm.token_files import Shard, read_token_files, write_token_files
from clickrank.llm.tokens import DocumentTokenizer, vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_text,
    with_conflicting_columns,
)
from tests.support import table

VALUES = st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))
RUNS = st.lists(st.tuples(VALUES, st.integers(1, 300)))
CHARACTERS = st.sampled_from("aZ's .\n\t1\x01é́Σ ") | st.characters(codec="utf-8")


def split_by_offsets(values, offsets):
    return [values[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None, database=None)
@given(texts=st.lists(st.text(CHARACTERS)))
def test_per_word_tokenization_matches_full_text_tokenization(
    tokenizer, plain_ids, texts
):
    assert split_by_offsets(*tokenizer.encode(pa.array(texts, pa.string()))) == list(
        map(plain_ids, texts)
    )


def test_whitespace_preserving_vocabulary_encodes_full_texts():
    path = vocabulary_path("byte_bpe_50k.json")
    text = "two  spaces\nand a line"
    ids, _ = DocumentTokenizer.from_file(path, end_id=7).encode(pa.array([text]))
    assert ids.tolist() == [*Tokenizer.from_file(path).encode(text).ids, 7]


def test_cache_handles_collisions_and_overflow():
    def encode_as_bytes(words):
        return pa.array(map(list, words.to_pylist()), pa.list_(pa.int32()))

    cache = TokenIdCache(encode_as_bytes, max_bytes=2000)
    for seed in range(20):
        words = make_text(60, seed).split()
        assert split_by_offsets(*cache.look_up(pa.array(words))) == [
            list(word.encode()) for word in words
        ]


@settings(deadline=None, database=None)
@given(
    RUNS, st.sampled_from([1, 7, 256, 1024]), st.sampled_from([4, 15, 60]), st.data()
)
def test_simple8b_round_trips_any_range(runs, block_values, escape_bits, data):
    values = [value for value, count in runs for _ in range(count)]
    encoded = simple8b.encode(np.array(values, np.uint32), block_values, escape_bits)
    assert simple8b.decode(encoded).tolist() == values
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert simple8b.decode(encoded, start, stop).tolist() == values[start:stop]


def test_simple8b_uses_densest_selector_and_escapes_outliers():
    values = [0] * 240 + [2] * 29 + [4_000_000_000] + [4000] * 5 + [30_000] * 4
    encoded = simple8b.encode(np.array(values))
    assert simple8b.SLOT_COUNTS[encoded.words >> 60].tolist() == [240, 30, 5, 4]
    assert encoded.escapes.tolist() == [4_000_000_000]


def test_token_files_contain_all_documents_in_id_order(
    spark, tmp_path, tokenizer, plain_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text(40, seed) for seed in range(150)),
        make_text(150_000, seed=1),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "start", "file", "token_ids", "_source"
    )
    write_token_files(docs, f"{tmp_path}/out", tokenizer, shard_tokens=700)
    rows = read_token_files(spark, f"{tmp_path}/out").orderBy("doc_id").collect()
    expected = list(map(plain_ids, texts))
    assert [np.frombuffer(row.token_ids, "<u4").tolist() for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == np.cumsum(
        [*map(len, expected)]
    ).tolist()

    index = spark.read.parquet(f"{tmp_path}/out/index").orderBy("start").collect()
    contents = [(tmp_path / "out/shards" / entry.file).read_bytes() for entry in index]
    shards = list(map(Shard.from_bytes, contents))
    assert len(shards) > 16
    assert np.concatenate([shard.doc_ids for shard in shards]).tolist() == list(
        range(len(texts))
    )
    for corrupted in (
        contents[0][:-9],
        b"not a token file, but long enough for a header",
    ):
        with pytest.raises(InputError):
            Shard.from_bytes(corrupted)


def test_write_keeps_duplicate_ids_and_drops_null_ids(spark, tmp_path, tokenizer):
    docs = table(
        spark, [(5, "a"), (None, "b"), (5, "a"), (-1, None)], "doc_id int, text string"
    )
    write_token_files(docs, f"{tmp_path}/out", tokenizer)
    df = read_token_files(spark, f"{tmp_path}/out").select(
        "doc_id", "start", "n_tokens"
    )
    assert sorted(map(tuple, df.collect())) == [(-1, 0, 1), (5, 1, 2), (5, 3, 2)]


def test_empty_table_round_trip(spark, tmp_path, tokenizer):
    write_token_files(documents(spark, []), f"{tmp_path}/out", tokenizer)
    assert read_token_files(spark, f"{tmp_path}/out").collect() == []
