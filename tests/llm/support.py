"""Small test corpora and brute-force reference implementations of the operators. All texts are synthetic."""

import string
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowwarden.sources.tables import create_literal_table

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id root count score size rate seed key row line lines removed place kind start words sketch weight vector node a.b"
).split()


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a multi-partition documents DataFrame that includes ``CONFLICTING_COLUMNS``. Default IDs start at 0."""
    texts = list(texts)
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return with_conflicting_columns(
        create_literal_table(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names that operators must pass through unchanged or ignore."""
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def load_sample_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a sample table from Parquet."""
    return spark.read.parquet(str(Path(data_dir, f"{name}.parquet")))


def generate_words(count: int, seed: int) -> list[str]:
    """Generate random words that are very unlikely to repeat."""
    rng = Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 9)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: int) -> str:
    """Return the output of ``generate_words`` as one space-separated line."""
    return " ".join(generate_words(count, seed))


def levenshtein(left: Sequence, right: Sequence) -> int:
    """Compute the edit distance using the standard dynamic programming algorithm."""
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                    previous_row[j] + (left_item != right_item),
                )
            )
    return row[-1]


def find_connected_components[Node: Hashable](
    nodes: Iterable[Node], edges: Iterable[tuple[Node, Node]]
) -> dict[Node, Node]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
