"""Synthetic documents and helpers for the corpus tests."""

import random

from pyspark.sql import functions as F

from tests.support import table

SYLLABLES = "ba be bi do du fa ge ha ki lo lu ma me ni no pa re ri sa so ta te vo zu é ü".split()


def make_text(num_words, seed):
    """Generate text of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def make_near_duplicate(text, num_edits, seed):
    """Return a near-duplicate of ``text`` with ``num_edits`` words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def junk(seed):
    """Generate low-quality text with symbol noise, all caps, menu separators or repeated words."""
    words = make_text(30 + seed % 50, seed).split()
    repeats = [word for word in words[:5] for _ in range(12)]
    variants = (
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(repeats),
    )
    return variants[seed % len(variants)]


def make_toxic_text(num_insults, seed):
    """Generate text with ``num_insults`` distinct nonsense words as placeholder insults."""
    rng = random.Random(seed)
    stems = "graxnub snorfle blivet quonk zarpin wugget klomp yerrik".split()
    words = make_text(rng.randint(20, 200), seed).split()
    words += [
        stem + rng.choice(["", "s", "ish"]) for stem in rng.sample(stems, num_insults)
    ]
    return " ".join(rng.sample(words, len(words)))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "It's they're we've I'M he'll she'd 'tis ''s",
    "a  b\n\nc \u00a0d\u3000e\x1cf\x85g  ",
    "ΟΔΟΣ Straße İstanbul e\u0301 \u0301 漢字かな 🙂👩‍👩‍👧 ½ 2024",
    "nul\x00byte \x01 mark\x01 <|endoftext|> \\ end",
    "y" * 3000,
    make_text(30_000, seed=0),
    "the same row",
    "the same row",
]


def documents(spark, texts, num_partitions=3):
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df, *names):
    """Add columns whose names may collide with the ones an operator creates."""
    return df.withColumns({name: F.lit("clash") for name in names})


def collect_by_id(df, key="doc_id"):
    """Collect rows into a dict indexed by ``key``, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
