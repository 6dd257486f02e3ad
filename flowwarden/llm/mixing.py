"""Mix sources to target weights by upsampling or downsampling their documents.

Word counts are summed per source to derive each source's target size and sampling rate. A document is emitted
``floor(rate)`` times, plus once more with probability equal to the rate's fractional part. The sources table is never
collected to the driver, since there may be one source per web host.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from flowwarden.functions.numbers import total
from flowwarden.operators.skew import lookup_join, with_row_number
from flowwarden.workspace import checkpoint

_UNIFORM_SCALE = 1 << 53


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size``, the count of words split on ASCII whitespace (0 for null text)."""
    word_count = regexp_count(coalesce("text", lit("")), lit(r"[^\x20\x09-\x0D]+"))
    return checkpoint(
        docs.select("doc_id", "source", word_count.cast("long").alias("size"))
    )


def cycling_weights(
    sources: DataFrame, weights: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Add a ``weight`` column by assigning ``weights`` round-robin, ordered by source name with nulls last."""
    numbered = with_row_number(sources, [], [asc_nulls_last("source")], "place")
    weight = get(
        lit([float(weight) for weight in weights]),
        ((col("place") - 1) % len(weights)).cast("int"),
    )
    return numbered.select(*sources.columns, weight.alias("weight"))


def compute_sampling_rates(
    doc_sizes: DataFrame,
    weight_fn: Callable[[DataFrame], DataFrame] = cycling_weights,
    *,
    budget: float = 1.5,
    max_rate: float = 2.0,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """Compute ``source_size``, ``weight``, ``target``, ``rate`` and the sampling ``seed`` for each source.

    ``weight_fn`` adds a non-negative weight to each source. ``budget`` times the corpus size is allocated by weight,
    capping each source at ``max_rate`` times its own size and redistributing the excess. Each source uses the seed
    from ``seeds`` whose sampled size is closest to its target, which matters for sources with few documents.

    A null source is treated like any other. A source with no words has a target and a rate of 0.
    """
    sources = checkpoint(
        weight_fn(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    size_cap = col("source_size") * float(max_rate)
    target = least(
        size_cap, col("weight") * _solve_words_per_weight(sources, size_cap, budget)
    )
    rates = sources.withColumns(
        {
            "target": target,
            "rate": coalesce(try_divide(target, "source_size"), lit(0.0)),
        }
    )

    def score_seed(seed: int) -> Column:
        sampled_size = F.sum(col("size") * _copy_count(lit(seed)))
        return struct(
            F.abs(sampled_size - col("target")).alias("miss"), lit(seed).alias("seed")
        )

    best_seed = array_min(array(*map(score_seed, seeds)))["seed"]
    return checkpoint(
        with_rates(doc_sizes, rates)
        .groupBy(*rates.columns)
        .agg(best_seed.alias("seed"))
    )


def _solve_words_per_weight(
    sources: DataFrame, size_cap: Column, budget: float
) -> float:
    """Find the words per unit weight by water-filling: reallocate the budget until no more sources reach their cap."""
    level = 0.0
    while True:
        is_capped = col("weight") * level >= size_cap
        remaining_budget = total("source_size") * budget - total(
            when(is_capped, size_cap)
        )
        (next_level,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if next_level is None or next_level <= level * (1 + 1e-12):
            return level
        level = next_level


def _copy_count(seed: Column) -> Column:
    uniform_draw = pmod(xxhash64("doc_id", seed), lit(_UNIFORM_SCALE)) / _UNIFORM_SCALE
    return floor("rate") + (uniform_draw < col("rate") - floor("rate")).cast("long")


def with_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Join ``rates`` on ``source``. The join key is wrapped in a struct to make the join null-safe."""
    join_key = struct("source")
    return lookup_join(
        df.withColumn("key", join_key),
        rates.withColumn("key", join_key).drop("source"),
        "key",
    ).drop("key")


def resample(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Sample each document at its source's rate, preserving all columns and adding a 1-based ``copy`` number.

    The random draw depends only on ``doc_id`` and the seed, so reruns are deterministic. Duplicate rows each count as a
    document but share one draw, as do rows with a null id. An existing ``copy`` column is replaced.
    """
    packed = docs.drop("copy").select(struct("*").alias("row"), "doc_id", "source")
    num_copies = _copy_count(col("seed"))
    copy_numbers = when(num_copies > 0, sequence(lit(1), num_copies.cast("int")))
    return with_rates(packed, rates.select("source", "rate", "seed")).select(
        "row.*", explode(copy_numbers).alias("copy")
    )


def mix_sources(
    docs: DataFrame,
    weight_fn: Callable[[DataFrame], DataFrame] = cycling_weights,
    **options,
) -> DataFrame:
    """Resample ``docs`` at the rates from ``compute_sampling_rates``. Empty input produces an empty result."""
    return resample(
        docs, compute_sampling_rates(compute_document_sizes(docs), weight_fn, **options)
    )
