"""Exact word, symbol and repetition counts over full texts, computed per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickrank.llm.expressions import let, total

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
CAPITAL = r"\p{Lu}"
WINDOW_WORDS = 5


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by at least one window, given ascending start positions."""
    lengths = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
    )
    return total(lengths)


def _find_duplicate_window_starts(in_order: Column) -> Column:
    """Return the ascending start positions of all duplicates in a sorted array of windows."""

    def is_duplicate(window: Column, index: Column) -> Column:
        prev_words, next_words = (
            F.get(in_order, index + step)["words"] for step in (-1, 1)
        )
        return (window["words"] == prev_words) | (window["words"] == next_words)

    return F.sort_array(F.filter(in_order, is_duplicate)["start"])


def _count_repeated_words(words: Column) -> Column:
    def build_window(start: Column) -> Column:
        return F.concat_ws(
            " ", words[start], *(words[start + i] for i in range(1, WINDOW_WORDS))
        )

    def attach_start(window: Column, start: Column) -> Column:
        return F.struct(window.alias("words"), start.alias("start"))

    def count_words_in_duplicates(windows: Column) -> Column:
        indexed = F.transform(windows, attach_start)
        n_covered = let(
            let(F.sort_array(indexed), _find_duplicate_window_starts),
            _count_covered_words,
        )
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), n_covered)

    last_start = F.size(words) - WINDOW_WORDS
    windows = F.transform(F.sequence(F.lit(0), last_start), build_window)
    return F.coalesce(
        F.when(last_start > 0, let(windows, count_words_in_duplicates)), F.lit(0)
    )


def text_counts(text: Column) -> Column:
    """Return a struct of counts for a non-null text column.

    - ``n_words``, ``word_chars``: words and their total length in code points.
    - ``n_symbols``, ``n_capitals``: symbol characters and uppercase letters.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words in any five-word window that occurs more than once in the text.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_capitals": F.regexp_count(text, F.lit(CAPITAL)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )
