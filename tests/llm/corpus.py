"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Documents = list[tuple[int | None, str | None]]

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = [
    "doc",
    "variant",
    "row",
    "part",
    "size",
    "home",
    "node",
    "start",
    "score",
    "removed_spans",
    "kept_text",
]


def make_documents_df(
    spark: SparkSession, docs: Documents, num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned documents DataFrame with extra columns whose names could collide."""
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(
        num_partitions
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def random_text(rng: random.Random, words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}é" for _ in range(words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"x{rng.randrange(50)}"] * rng.randrange(
            len(words) == 1, 2
        )
    return " ".join(words)


def connected_components(
    ids: list[int | None], adjacency: list[list[int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component. ``adjacency`` lists each row's neighbours by index."""
    min_ids: dict[int, int | None] = {}
    for row in range(len(ids)):
        if row not in min_ids:
            visited = {row}
            while (
                frontier := {
                    neighbour for node in visited for neighbour in adjacency[node]
                }
                - visited
            ):
                visited |= frontier
            min_ids |= dict.fromkeys(
                visited,
                min((ids[i] for i in visited if ids[i] is not None), default=None),
            )
    return [min_ids[row] for row in range(len(ids))]
