"""Extract regex matches and their offsets using only built-in Spark functions.

Offsets are zero-based and measured in code points. End offsets are exclusive.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    explode,
    get,
    inline,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from flowwarden.functions.evaluation import evaluate_once

CONTEXT_CHARS = 48


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums by recursive doubling. Appending sums one by one would copy it each time."""

    def scan_step(totals: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(
            totals,
            lambda value, index: value + coalesce(get(totals, index - stride), lit(0)),
        )

    return aggregate(
        sequence(lit(0), log2(size(numbers) + 1).cast("int")), numbers, scan_step
    )


def find_matches(
    docs: DataFrame,
    patterns: Mapping[str, str],
    prefilters: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Find each pattern's leftmost non-overlapping matches in the full ``text``. Matches must not be zero-length.

    Returns ``doc_id``, ``kind`` (the pattern's key), ``start``, ``end``, ``value``, and the context ``before`` and
    ``after`` the match, which stops at the adjacent match. Runtime is near linear regardless of the number of matches.
    ``prefilters`` optionally maps a kind to a cheap condition that must hold for its pattern to match.
    """
    prefilters = dict.fromkeys(patterns, lit(True)) | dict(prefilters or {})
    kinds = array(
        *(
            when(prefilters[kind] & col("text").rlike(regex), kind)
            for kind, regex in patterns.items()
        )
    )
    matches_and_gaps = (
        when(
            col("kind") == kind,
            struct(regexp_extract_all("text", lit(regex), 0), split("text", regex)),
        )
        for kind, regex in patterns.items()
    )
    lengths = transform(
        "values", lambda value, index: length(value) + length(get("gaps", index))
    )

    def build_match(value: Column, index: Column) -> Column:
        return struct(
            (get("ends", index) - length(value)).alias("start"),
            get("ends", index).alias("end"),
            value.alias("value"),
            right(get("gaps", index), lit(CONTEXT_CHARS)).alias("before"),
            left(get("gaps", index + 1), lit(CONTEXT_CHARS)).alias("after"),
        )

    return (
        docs.select("doc_id", "text", explode(array_compact(kinds)).alias("kind"))
        .select(
            "doc_id",
            "kind",
            inline(array(coalesce(*matches_and_gaps))).alias("values", "gaps"),
        )
        .select("*", evaluate_once(prefix_sums(lengths)).alias("ends"))
        .select("doc_id", "kind", inline(transform("values", build_match)))
    )
