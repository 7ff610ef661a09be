"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_dataframe

_SYLLABLES = [
    "ba",
    "ke",
    "li",
    "mo",
    "nu",
    "pra",
    "sel",
    "tor",
    "vin",
    "wu",
    "zan",
    "dre",
    "fo",
    "gil",
]
VOCABULARY = [
    "".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_STOP_WORDS = ["the", "of", "and", "to", "in", "is"]


def words(seed: object, count: int) -> list[str]:
    """Generate seeded random words, about a quarter of which are stop words."""
    rng = random.Random(str(seed))
    return [
        rng.choice(_STOP_WORDS if rng.random() < 0.25 else VOCABULARY)
        for _ in range(count)
    ]


def generate_text(seed: object, count: int, sentence_words: int = 8) -> str:
    """Generate `count` random words, split into sentences of up to `sentence_words` words."""
    tokens = words(seed, count)
    sentences = (
        tokens[start : start + sentence_words]
        for start in range(0, count, sentence_words)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame of the texts, with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts), partitions)


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return make_dataframe(spark, "doc_id long, text string", rows).repartition(
        partitions
    )


def collect_by_id(df: DataFrame, column: str) -> list:
    """Collect one column as a list, ordered by `doc_id`."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id").column(1).to_pylist()


def least_reachable(
    nodes: Iterable[int], edges: Iterable[Sequence[int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted([components[a], components[b]], key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}
