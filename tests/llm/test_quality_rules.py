"""Tests for text counts and risk-controlled cutoffs on synthetic clean and corrupted texts."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from clickrank.llm.expressions import binomial_p_value
from clickrank.llm.quality_rules import (
    RULES,
    apply_rules,
    calibrate_rules,
    compute_text_counts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    junk,
    make_text,
    with_conflicting_columns,
)
from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
LABEL_SCHEMA = "doc_id long, quality int"


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


def test_counts_match_python_reference(spark):
    rng, fragments = random.Random(0), ["a ", "a ", "b ", "b\n", "\n", " \r", "#🙂"]
    texts = [*EDGE_CASE_TEXTS, "a a a a a", "a a a a a a", *map(junk, range(8))]
    texts += ["".join(rng.choices(fragments, k=size % 60)) for size in range(400)]
    docs = table(
        spark, [(i, text, None) for i, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    rows = collect_by_id(
        compute_text_counts(
            with_conflicting_columns(docs, "stratum", "n_words").repartition(2)
        )
    )
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].asDict().items() >= reference_counts(text or "").items()


def test_p_values_match_exact_binomial_cdf(spark):
    cases = zip(
        [0, 0, 0, 1, 3, 20, 21, 170, 9], [0, 1, 59, 20, 150, 500, 421, 4000, 100]
    )
    p_value = binomial_p_value(F.col("k"), F.col("n"), 0.05)
    for k, n, actual in (
        table(spark, cases, "k long, n long").select("*", p_value).collect()
    ):
        exact = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert actual == pytest.approx(float(exact) if 20 * k <= n else 1, rel=1e-9)


def test_ratio_equal_to_cutoff_passes(spark):
    counts = table(spark, [(1, 2), (2, 3), (0, 0)], "n_symbols long, n_words long")
    assert [
        row[0] for row in counts.select(RULES[0].rejects(F.lit(0.5))).collect()
    ] == [0, 1, 0]


def test_cutoffs_are_calibrated_per_stratum(spark):
    def make_stratum_text(lang, seed):
        if seed % 5 == 0:
            return make_text(40, seed).replace(" ", "### " if seed % 2 else " | ")
        return make_text(40, seed) + "<&>" * (seed % 16) * (lang == "code")

    langs = ["prose"] * 600 + ["code"] * 600 + [None] * 30 + ["new"]
    docs = table(
        spark,
        [(i, make_stratum_text(lang, i), lang) for i, lang in enumerate(langs)],
        DOCUMENT_SCHEMA,
    )
    labels = [(i, int(i % 5 > 0)) for i in range(1230) if i % 3]
    counts = compute_text_counts(docs.union(docs.filter("doc_id = 1")))
    cutoffs = calibrate_rules(
        counts, table(spark, [*labels, (1, 0), (2, None), (None, 1)], LABEL_SCHEMA)
    )

    by_stratum = collect_by_id(cutoffs, "stratum")
    assert (
        by_stratum["prose"].good,
        by_stratum["prose"].missed,
        by_stratum[""].level,
    ) == (320, 0, 0)
    assert (
        by_stratum["code"].most_symbols_per_word
        > 0.8
        > by_stratum["prose"].most_symbols_per_word
    )
    assert all(row.p_value <= 0.05 / 3 for row in by_stratum.values() if row.level)

    rows = apply_rules(counts, cutoffs).collect()
    rejected = {row.doc_id: row.failed_rules for row in rows if not row.kept}
    expected_rejected_ids = [*range(0, 600, 5), *range(605, 1200, 10)]
    assert len(rows) == len(langs) + 1
    assert rejected == dict.fromkeys(expected_rejected_ids, ["most_symbols_per_word"])


def test_more_strata_require_stronger_evidence(spark):
    texts = [
        make_text(40, seed).replace(" ", "### " if seed < 5 else " ")
        for seed in range(75)
    ]
    labels = table(spark, [(i, int(i >= 5)) for i in range(75)], LABEL_SCHEMA)
    for n_extra_strata, is_certified in ((0, True), (5, False)):
        strata = ["main"] * (75 - n_extra_strata) + list(
            map(str, range(n_extra_strata))
        )
        rows = zip(range(75), texts, strata)
        cutoffs = calibrate_rules(
            compute_text_counts(table(spark, rows, DOCUMENT_SCHEMA)), labels
        )
        assert (collect_by_id(cutoffs, "stratum")["main"].level > 0) == is_certified


def test_empty_table(spark):
    counts = compute_text_counts(table(spark, [], DOCUMENT_SCHEMA))
    assert (
        apply_rules(
            counts, calibrate_rules(counts, table(spark, [], LABEL_SCHEMA))
        ).collect()
        == []
    )
