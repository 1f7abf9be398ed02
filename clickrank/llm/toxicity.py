"""Toxicity grading using ordinal regression on term-presence features.

A term is a lowercased word, or a word prefix followed by ``*`` to match inflected forms. A term
with a ``+`` suffix only matches texts that repeat it frequently, which distinguishes abuse from
occasional benign use. There is no built-in word list: terms that are significantly more common
in toxic examples are selected as features. Scoring uses the full text and requires no shuffle.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    to_binary,
    to_lists,
)
from clickrank.llm.ordinal import fit_cumulative_link
from clickrank.llm.texts import DOC_ID, TEXT, Words, doc_id, sanitize_text
from clickrank.llm.workers import make_arrow_udf, map_partitions
from clickrank.runtime.scratch import store

STEM_LENGTHS = (3, 4, 5, 6, 7, 8)

# A term counts as repeated if it occurs more than once, and at least once per this many words.
REPETITION_WORDS = 200
REPEATED_TERM_MARKER = "+"

# A feature must be this many times more common in toxic texts and pass a G-test at p < 0.001.
LEAST_ENRICHMENT, LEAST_EVIDENCE = 3, 10.83

# A term is considered abusive if it raises the log odds of toxicity by at least this much.
ABUSIVE_WEIGHT = 1.0

_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"
_WORD_BYTES = [*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)]
_FOLDED_BYTES = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()


def _words(texts: pa.Array) -> Words:
    """Split texts into lowercased alphanumeric words."""
    content, offsets = from_binary(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " ")
    )
    normalized = np.frombuffer(content.tobytes().translate(_FOLDED_BYTES), np.uint8)
    words = Words.of(to_binary(normalized, offsets).view(pa.string()))
    return words._replace(distinct=pc.utf8_lower(words.distinct))


def _extract_terms(words: pa.Array) -> pa.Array:
    """Return all words, then their stems of each length, with null where a word is too short."""
    word_lengths = pc.utf8_length(words)
    terms = [words]
    for stem_length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), "*", ""
        )
        terms.append(pc.if_else(pc.less(word_lengths, stem_length), None, stems))
    return pa.concat_arrays(terms)


def _find_term_occurrences(
    words: Words, term_ids: pa.Array, n_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, term ID) pairs as two arrays, sorted by text index.

    A term that counts as repeated in a text gets a second pair, with its ID offset by ``n_terms``.
    """
    ids_by_word = term_ids.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1).T
    id_lists = to_lists(
        ids_by_word[ids_by_word >= 0],
        lengths_to_offsets((ids_by_word >= 0).sum(axis=1)),
    )
    matched_ids, offsets = from_lists(id_lists.take(words.codes))
    keys = np.sort(
        offsets_to_parent_indices(offsets[words.offsets]) << 32 | matched_ids
    )
    run_bounds = run_offsets(keys)
    pairs = keys[run_bounds[:-1]]
    counts = np.diff(run_bounds)
    is_repeated = (counts > 1) & (
        counts * REPETITION_WORDS >= np.diff(words.offsets)[pairs >> 32]
    )
    pairs = np.sort(np.concatenate([pairs, pairs[is_repeated] + n_terms]))
    return pairs >> 32, pairs & 0xFFFFFFFF


def _find_terms(df: DataFrame, terms: Sequence[str]) -> Column:
    """Return an array column with the indices of the ``terms`` found in each row's text."""
    base_terms = sorted({term.removesuffix(REPEATED_TERM_MARKER) for term in terms})
    term_to_index = {term: index for index, term in enumerate(terms)}
    vocabulary = [*base_terms, *(term + REPEATED_TERM_MARKER for term in base_terms)]
    id_to_index = np.array(
        [term_to_index.get(term, -1) for term in vocabulary], np.int32
    )

    def find_terms(texts: pa.Array) -> pa.Array:
        words = _words(texts)
        term_ids = pc.index_in(
            _extract_terms(words.distinct), pa.array(base_terms, pa.string())
        )
        text_indices, matched_ids = _find_term_occurrences(
            words, term_ids, len(base_terms)
        )
        is_feature = id_to_index[matched_ids] >= 0
        offsets = np.searchsorted(text_indices[is_feature], np.arange(len(texts) + 1))
        return to_lists(id_to_index[matched_ids[is_feature]], offsets)

    return make_arrow_udf(df.sparkSession, find_terms, "array<int>")(sanitize_text())


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model with term weights shared by all ``grades`` and ascending grade thresholds."""

    weights: dict[str, float]
    grades: tuple[int, ...]
    thresholds: tuple[float, ...]

    def _verdicts(self, docs_df: DataFrame) -> dict[str, Column]:
        weights = F.lit(np.array(list(self.weights.values()), float))
        term_indices = _find_terms(docs_df, list(self.weights))
        margin = F.aggregate(
            term_indices, F.lit(0.0), lambda acc, index: acc + weights[index]
        )
        expected_severity = F.lit(float(self.grades[0]))
        grade = F.lit(self.grades[0])
        for lower, upper, threshold in zip(
            self.grades, self.grades[1:], self.thresholds
        ):
            expected_severity += (upper - lower) / (1 + F.exp(threshold - margin))
            grade += (upper - lower) * (margin > threshold).cast("int")
        return {
            "expected_severity": expected_severity,
            "grade": grade,
            "toxic": grade > 0,
        }

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add the ``expected_severity``, median ``grade`` and boolean ``toxic`` columns.

        Null or empty text has no terms and gets the lowest possible severity. Ties between two
        grades resolve to the lower one. Duplicate rows get identical results.
        """
        return docs_df.withColumns(self._verdicts(docs_df))

    def keep_harmless(self, docs_df: DataFrame) -> DataFrame:
        """Filter out toxic rows without a shuffle, leaving the other rows unchanged."""
        return docs_df.filter(~self._verdicts(docs_df)["toxic"])


def _sample_examples(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Materialize the distinct texts of up to ``limit`` labelled IDs, with their max ``grade``."""
    grades_df = (
        labels_df.filter(F.col(label_col) >= 0)
        .groupBy(doc_id())
        .agg(F.max(label_col).alias("grade"))
    )
    matched_df = grades_df.join(docs_df.select(doc_id()), DOC_ID, "left_semi")
    sampled_df = matched_df.orderBy(F.xxhash64(DOC_ID), DOC_ID).limit(limit)
    texts_df = docs_df.select(doc_id(), sanitize_text()).join(
        F.broadcast(sampled_df), DOC_ID
    )
    return store(
        texts_df.groupBy(TEXT).agg(F.max("grade").cast("int").alias("grade")),
        "examples",
    )


def _count_terms(examples_df: DataFrame) -> DataFrame:
    """Compute each term's total and toxic document frequency, and a checksum of its texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _words(batch[TEXT])
            base_terms = _extract_terms(words.distinct).dictionary_encode()
            repeated_terms = pc.binary_join_element_wise(
                base_terms.dictionary, REPEATED_TERM_MARKER, ""
            )
            terms = pa.concat_arrays([base_terms.dictionary, repeated_terms])
            text_indices, matched_ids = _find_term_occurrences(
                words, base_terms.indices, len(repeated_terms)
            )
            checksums = np.zeros(len(terms), np.int64)
            is_toxic = batch["grade"].to_numpy() > 0
            np.bitwise_xor.at(
                checksums, matched_ids, batch["checksum"].to_numpy()[text_indices]
            )
            text_counts = np.bincount(matched_ids, minlength=len(terms))
            toxic_counts = np.bincount(
                matched_ids[is_toxic[text_indices]], minlength=len(terms)
            )
            yield pa.record_batch(
                [terms, text_counts, toxic_counts, checksums], columns
            ).filter(text_counts > 0)

    columns = ["term", "texts", "toxic", "checksum"]
    hashed_df = examples_df.withColumn("checksum", F.xxhash64(TEXT))
    counts_df = map_partitions(
        hashed_df, count_partition, "term string, texts long, toxic long, checksum long"
    )
    totals_df = counts_df.groupBy("term").agg(
        F.sum("texts"), F.sum("toxic"), F.bit_xor("checksum")
    )
    return totals_df.toDF(*columns)


def _select_terms(examples_df: DataFrame, limit: int) -> dict[str, float]:
    """Return the terms most associated with toxicity, mapped to their G-statistics.

    Terms that occur in exactly the same texts are deduplicated, keeping the longest.
    """
    n_texts, n_toxic = examples_df.agg(
        F.count("*"), F.count_if(F.col("grade") > 0)
    ).first()
    if not 0 < n_toxic < n_texts:
        return {}
    toxic_rate = n_toxic / n_texts
    text_count = F.col("texts")
    toxic_count = F.col("toxic")
    clean_count = F.col("texts") - F.col("toxic")
    g_statistic = 2 * sum(
        F.zeroifnull(observed * F.log(observed / (text_count * expected_rate)))
        for observed, expected_rate in (
            (toxic_count, toxic_rate),
            (clean_count, 1 - toxic_rate),
        )
    )
    is_enriched = toxic_count / toxic_rate >= LEAST_ENRICHMENT * clean_count / (
        1 - toxic_rate
    )
    significant_df = _count_terms(examples_df).filter(
        is_enriched & (g_statistic >= LEAST_EVIDENCE)
    )
    specificity = F.struct(
        F.length(F.btrim("term", F.lit("*"))), -F.length("term"), "term"
    )
    deduped_df = significant_df.groupBy("checksum").agg(
        F.max_by("term", specificity).alias("term"),
        F.max(g_statistic).alias("evidence"),
    )
    return dict(
        deduped_df.drop("checksum")
        .orderBy(F.desc("evidence"), "term")
        .limit(limit)
        .collect()
    )


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    severity_steps: Sequence[int] = (),
    max_examples: int = 30_000,
    max_terms: int = 1000,
    penalty: float = 0.5,
) -> ToxicityModel:
    """Fit a model to the documents graded in ``labels_df``: 0 is non-toxic, higher is more severe.

    Up to ``max_examples`` labelled documents are sampled by ID hash and deduplicated by text.
    Only the presence of up to ``max_terms`` features is collected to the driver, not the texts.
    A term's weight is regularized by ``penalty`` at the significance threshold, and by less as
    its G-statistic grows.

    Binary labels can be refined with ``severity_steps``, a sequence of thresholds on the number
    of distinct abusive words. An initial fit identifies those words, and each toxic example then
    moves up one grade per threshold it reaches.

    Null and negative labels are ignored. If an ID or text has several labels, the highest is used.
    With a single grade, the model always predicts that grade; with no labels, it predicts 0.
    """
    examples_df = _sample_examples(docs_df, labels_df, label_col, max_examples)
    term_scores = _select_terms(examples_df, max_terms)
    terms = list(term_scores)
    g_statistics = np.array(list(term_scores.values()))
    penalties = penalty * (LEAST_EVIDENCE / g_statistics) ** 2
    features_df = examples_df.select(
        _find_terms(examples_df, terms).alias("terms"), "grade"
    )
    patterns = sorted(features_df.groupBy("terms", "grade").count().collect())
    features, offsets = from_lists(
        pa.array([row.terms for row in patterns], pa.list_(pa.int64()))
    )
    labels, counts = (
        np.array([row[name] for row in patterns], int) for name in ("grade", "count")
    )

    def fit(grades: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
        levels, ranks = np.unique(grades, return_inverse=True)
        params = fit_cumulative_link(features, offsets, ranks, counts, penalties)
        return levels.tolist() or [0], *params

    levels, weights, thresholds = fit(labels)
    if severity_steps:
        # All terms from one word share a prefix, so deduplicate on it to count each word once.
        abusive_indices = np.flatnonzero(weights >= ABUSIVE_WEIGHT)
        prefixes = {i: terms[i][: STEM_LENGTHS[0]] for i in abusive_indices}
        abusive_counts = [
            len({prefixes[i] for i in row.terms if i in prefixes}) for row in patterns
        ]
        increments = np.searchsorted(
            sorted(severity_steps), abusive_counts, side="right"
        )
        levels, weights, thresholds = fit(labels + increments * (labels > 0))
    positive_weights = {
        term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0
    }
    return ToxicityModel(positive_weights, tuple(levels), tuple(thresholds.tolist()))
