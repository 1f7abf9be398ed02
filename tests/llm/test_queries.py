"""Tests for the predefined corpus jobs on the supplied tables, against reference implementations."""

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickrank.llm import queries
from clickrank.llm.byte_bpe import BytePairCodec
from clickrank.llm.tokens import vocabulary_path
from clickrank.llm.toxicity import fit_toxicity_model
from tests.llm.support import collect_by_id
from tests.llm.test_neighbours import collect_neighbours, brute_force_knn
from tests.llm.test_quality_rules import reference_counts


def read_column(data_dir, table_name, column):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        sorted(zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist()))
    )


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4"))


@pytest.fixture(scope="module")
def texts(medium_tables):
    return read_column(medium_tables, "documents", "text")


def test_nearest_neighbours_meet_recall_target(spark, medium_tables):
    vectors = read_column(medium_tables, "embeddings", "embedding")
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    actual = collect_neighbours(queries.nearest_neighbours(spark, medium_tables))
    assert len(actual) == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.9 * len(actual)


def test_main_text_matches_article_element(spark, medium_tables):
    rows = collect_by_id(queries.page_main_text(spark, medium_tables), "page_id")
    for page_id, page in read_column(medium_tables, "pages", "html").items():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert (rows[page_id].text, rows[page_id].n_chars) == (text, len(text))


def test_quality_predictions_are_accurate_on_held_out_split(
    spark, medium_tables, texts
):
    rows = collect_by_id(queries.quality_scores(spark, medium_tables))
    assert all(
        rows[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i in texts
    )
    labels = read_column(medium_tables, "labels", "quality")
    assert (
        np.mean([rows[i].predicted == labels[i] for i in labels if rows[i].held_out])
        > 0.95
    )


def test_toxicity_grades_match_labels(spark, medium_tables, texts):
    rows = collect_by_id(queries.toxicity_grades(spark, medium_tables))
    labels = read_column(medium_tables, "labels", "toxic")
    assert rows.keys() == texts.keys() and {row.grade for row in rows.values()} == {
        0,
        1,
        2,
        3,
    }
    assert np.mean([rows[i].toxic == labels[i] for i in labels]) > 0.98


def test_detects_toxicity_in_held_out_documents(spark, large_tables):
    docs, labels = (
        queries.read_table(spark, large_tables, name)
        for name in ("documents", "labels")
    )
    train_labels = labels.filter("doc_id % 3 > 0")
    model = fit_toxicity_model(
        docs, train_labels, severity_steps=queries.SEVERITY_STEPS
    )
    rows = collect_by_id(model.score(docs).select("doc_id", "toxic"))
    ground_truth = read_column(large_tables, "labels", "toxic")
    false_positive_rate, recall = (
        np.mean(
            [
                rows[i].toxic
                for i in ground_truth
                if i % 3 == 0 and ground_truth[i] == label
            ]
        )
        for label in (0, 1)
    )
    assert recall > 0.9 and false_positive_rate < 0.01


def test_token_files_match_reference_tokenizer(spark, medium_tables, texts, plain_ids):
    rows = collect_by_id(queries.token_file_checksums(spark, medium_tables))
    offset = 0
    for doc_id, ids in zip(texts, map(plain_ids, texts.values())):
        assert rows[doc_id] == (doc_id, offset, len(ids), checksum(ids))
        offset += len(ids)


def test_byte_bpe_round_trip_digests(spark, medium_tables, texts):
    rows = collect_by_id(queries.byte_bpe_round_trip(spark, medium_tables))
    codec = BytePairCodec.from_file(vocabulary_path(queries.BYTE_VOCABULARY))
    id_lists = codec.encode(pa.array(texts.values())).field("token_ids").to_pylist()
    for (doc_id, text), ids in zip(texts.items(), id_lists):
        digests = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (",".join(map(str, ids)), text)
        )
        assert rows[doc_id] == (doc_id, len(ids), *digests)


def test_packed_pieces_cover_all_tokens(spark, medium_tables, texts, plain_ids):
    ids = dict(zip(texts, map(plain_ids, texts.values())))
    doc_lengths = Counter()
    seq_lengths = Counter()
    for row in queries.packed_pieces(spark, medium_tables).collect():
        assert row.ids_crc32 == checksum(
            ids[row.doc_id][row.start : row.start + row.length]
        )
        doc_lengths[row.doc_id] += row.length
        seq_lengths[row.sequence_id] += row.length
    assert doc_lengths == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert seq_lengths.total() > 0.99 * 4096 * len(seq_lengths)


def test_quality_rules_keep_good_documents(spark, medium_tables, texts):
    rows = collect_by_id(queries.quality_rule_verdicts(spark, medium_tables))
    for doc_id, text in texts.items():
        assert rows[doc_id].asDict().items() >= reference_counts(text).items()
    assert not any(row.kept and row.base_failed for row in rows.values())
    labels = read_column(medium_tables, "labels", "quality")
    good_rows = [rows[i] for i in labels if labels[i] and not rows[i].base_failed]
    assert np.mean([row.kept for row in good_rows]) > 0.95
