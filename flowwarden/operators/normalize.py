"""Normalize flow records: snake-case column names, a single event time and a complete set of numeric features."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, expr
from pyspark.sql.types import IntegralType, TimestampNTZType, TimestampType

from flowwarden.functions.addresses import VALID_KINDS, address_kind
from flowwarden.functions.cells import normalize_column_name
from flowwarden.functions.evaluation import evaluate_once
from flowwarden.functions.times import event_time, from_instant
from flowwarden.schema import FEATURES

ADDRESS_COLUMNS = ("src_ip", "dst_ip")


class MissingColumnError(ValueError):
    """Raised when the flows are missing a required column."""


def require_columns(flows: DataFrame, *names: str) -> None:
    """Raise ``MissingColumnError``, listing the missing and available columns, if any of ``names`` is absent."""
    missing = [name for name in names if name not in flows.columns]
    if missing:
        raise MissingColumnError(
            f"the flows lack {', '.join(missing)}; they have {', '.join(flows.columns)}"
        )


def normalize_column_names(flows: DataFrame, *, cwr_as_cwe: bool = False) -> DataFrame:
    """Rename columns from either naming convention to snake case.

    If a column appears in both conventions, keep the title-case one, since models are trained on it; for address
    columns, keep the snake-case one. ``cwr_as_cwe`` populates a missing ``cwe_flag_count`` feature from the
    extractor's ``cwr_flag_count``, which counts the same TCP flag. Otherwise the feature defaults to 0.
    """
    original_names, best_ranks = flows.columns, {}
    for position, name in enumerate(original_names):
        normalized = normalize_column_name(name)
        rank = ((name == normalized) != (normalized in ADDRESS_COLUMNS), position)
        best_ranks[normalized] = min(best_ranks.get(normalized, rank), rank)
    new_names = {
        position: normalized for normalized, (_, position) in best_ranks.items()
    }
    renamed = flows.toDF(
        *(
            new_names.get(position, "_other_spelling")
            for position in range(len(original_names))
        )
    )
    renamed = renamed.drop("_other_spelling")
    if (
        cwr_as_cwe
        and "cwr_flag_count" in best_ranks
        and "cwe_flag_count" not in best_ranks
    ):
        return renamed.withColumn("cwe_flag_count", col("cwr_flag_count"))
    return renamed


def with_event_time(flows: DataFrame) -> DataFrame:
    """Add the event time ``ts`` from a string- or timestamp-typed ``timestamp``; null if it cannot be parsed."""
    require_columns(flows, "timestamp")
    timestamp = col("timestamp")
    data_type = flows.schema["timestamp"].dataType
    if isinstance(data_type, TimestampNTZType):
        return flows.withColumn("ts", timestamp)
    if isinstance(data_type, TimestampType):
        return flows.withColumn("ts", from_instant(timestamp))
    return flows.withColumn("ts", evaluate_once(event_time(timestamp.cast("string"))))


def filter_timed_flows(flows: DataFrame) -> DataFrame:
    """Add the event time ``ts`` and drop flows where it is null."""
    return with_event_time(flows).filter(col("ts").isNotNull())


def drop_null_addresses(df: DataFrame) -> DataFrame:
    """Drop rows with a null source or destination address."""
    return df.filter(col("src_ip").isNotNull() & col("dst_ip").isNotNull())


def filter_to_device(df: DataFrame, device_ip: str) -> DataFrame:
    """Keep the rows whose destination is the given protected device."""
    return df.filter(col("dst_ip") == device_ip)


def with_address_kinds(flows: DataFrame) -> DataFrame:
    """Add ``src_kind``, ``dst_kind`` and ``quarantined``, which is true unless both addresses are valid."""
    kinds = {
        "src_kind": address_kind(col("src_ip")),
        "dst_kind": address_kind(col("dst_ip")),
    }
    is_valid = col("src_kind").isin(*VALID_KINDS) & col("dst_kind").isin(*VALID_KINDS)
    return flows.withColumns(kinds).withColumn("quarantined", ~is_valid)


def _doubles_sql(flows: DataFrame, features: Sequence[str]) -> list[str]:
    quoted_names = {name: "`" + name.replace("`", "``") + "`" for name in flows.columns}
    return [
        f"try_cast({quoted_names.get(normalize_column_name(name), 'NULL')} AS double)"
        for name in features
    ]


def _cleaned_sql(flows: DataFrame, features: Sequence[str]) -> list[str]:
    return [
        f"nanvl(coalesce({value}, 0d), 0d)" for value in _doubles_sql(flows, features)
    ]


def _array_from_sql(values_sql: Iterable[str]) -> Column:
    return expr(f"array({', '.join(values_sql)})")


def raw_feature_array(flows: DataFrame) -> Column:
    """Return the raw features as an array of doubles, with null for missing columns."""
    return _array_from_sql(_doubles_sql(flows, FEATURES))


def feature_array(flows: DataFrame) -> Column:
    """Return the cleaned features as an array of doubles; see ``feature_columns``."""
    return _array_from_sql(_cleaned_sql(flows, FEATURES))


def scaled_feature_array(flows: DataFrame, stddevs: Sequence[float]) -> Column:
    """Scale the cleaned features to unit standard deviation, without centring. Zero-variance features become 0."""
    pairs = zip(_cleaned_sql(flows, FEATURES), stddevs, strict=True)
    return _array_from_sql(
        f"{value} / double('{stddev!r}')" if stddev else "0d" for value, stddev in pairs
    )


def feature_columns(
    flows: DataFrame, features: Sequence[str] = FEATURES
) -> list[Column]:
    """Return the features, named in either convention, as double columns.

    Nulls, NaNs and missing columns become 0. Infinite values are preserved.
    """
    return [
        expr(sql).alias(name)
        for name, sql in zip(features, _cleaned_sql(flows, features), strict=True)
    ]


def has_infinite_feature(flows: DataFrame) -> Column:
    """Return whether any feature of a flow is infinite; never null."""
    integer_cols = {
        field.name for field in flows.schema if isinstance(field.dataType, IntegralType)
    }
    abs_sql = (
        f"abs({value})"
        for value in _cleaned_sql(
            flows, [name for name in FEATURES if name not in integer_cols]
        )
    )
    return array_contains(_array_from_sql(["0d", *abs_sql]), float("inf"))
