"""Helpers for building small synthetic test corpora."""

import random

from clustermill.execution import create_small_frame

DOCS_SCHEMA = "doc_id bigint, text string"


def make_random_text(seed: int, n_words: int, vocab_size: int = 5_000) -> str:
    """Generate text from random synthetic words. Texts with different seeds share no long passage."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents(spark, rows, n_partitions: int = 3):
    """Create a (doc_id, text) DataFrame with ``n_partitions`` partitions."""
    return create_small_frame(spark, list(rows), DOCS_SCHEMA).repartition(n_partitions)


def with_conflicting_columns(df, *col_names: str):
    """Add placeholder columns with the given names, plus a column with a dotted name and a NullType column."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*col_names, "a.b")), "NULL AS nothing"
    )


def collect_by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}
