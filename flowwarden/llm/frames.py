"""DataFrame transformations shared by several operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    lit,
    pmod,
    row_number,
    shiftright,
    substring,
    xxhash64,
)

from flowwarden.operators.skew import fits_broadcast
from flowwarden.workspace import checkpoint

# Spark bitmaps are 4 kB each, which caps the Bloom filter at 16 MB regardless of the number of keys.
_BITMAPS, _BITMAP_BITS = 4096, 32_768


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and deduplicate the rest, keeping the row with the smallest ``content`` value.

    If there are no duplicates, only the key column is shuffled.
    """
    rows = rows.filter(col(key).isNotNull())
    if rows.groupBy(key).count().filter("count > 1").isEmpty():
        return rows
    rank_col = unique_column_name(rows, "place")
    ranked = rows.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(key).orderBy(asc_nulls_last(content))),
    )
    return ranked.filter(col(rank_col) == 1).drop(rank_col)


def join_by_id(
    rows: DataFrame, other: DataFrame, how: str = "inner", key: str = "doc_id"
) -> DataFrame:
    """Perform an ``inner``, ``left``, ``semi`` or ``anti`` join on a non-skewed integer or string key.

    To avoid shuffling wide rows, ``other`` is broadcast if its measured size is small enough. Otherwise only rows that
    pass a Bloom filter of its keys are shuffled, in which case left and anti joins scan ``rows`` twice.
    """
    if fits_broadcast(other):
        return _join(rows, broadcast(other), how, key)
    candidates, unmatched = split_by_bloom_filter(rows, other, key)
    joined = _join(candidates, other, how, key)
    if how not in ("left", "anti"):
        return joined
    null_columns = (
        lit(None).cast(field.dataType)
        for field in joined.schema.fields[len(rows.columns) :]
    )
    return joined.union(unmatched.select("*", *null_columns))


def split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches in ``other``, using a single-hash Bloom filter.

    The false positive rate is 7% at ten million keys and about 50% at a hundred million. There are no false negatives.
    """
    bucket_col = unique_column_name(rows, "bitmap_no")
    bitmap_col = unique_column_name(rows, "bitmap")
    key_hash = xxhash64(col(key).cast("string"))
    bucket = pmod(shiftright(key_hash, 32), lit(_BITMAPS))
    bit = pmod(key_hash, lit(_BITMAP_BITS))
    # Shuffle the bit positions before aggregating. Otherwise every task would build a full set of bitmaps.
    bits = other.select(bucket.alias(bucket_col), bit.alias("bit")).repartition(
        bucket_col
    )
    bitmaps = checkpoint(
        bits.groupBy(bucket_col).agg(bitmap_construct_agg("bit").alias(bitmap_col))
    )
    probed = rows.withColumn(bucket_col, bucket).join(
        broadcast(bitmaps), bucket_col, "left"
    )
    may_match = _is_bit_set(col(bitmap_col), bit.cast("int"))
    return probed.filter(may_match).drop(bucket_col, bitmap_col), probed.filter(
        ~may_match
    ).drop(bucket_col, bitmap_col)


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    byte = conv(F.hex(substring(bitmap, shiftright(bit, 3) + 1, 1)), 16, 10).cast("int")
    return getbit(byte, bit % 8).eqNullSafe(1)


def _join(rows: DataFrame, other: DataFrame, how: str, key: str) -> DataFrame:
    joined = rows.join(other, key, how)
    column_order = [*rows.columns, *joined.columns[len(rows.columns) :]]
    return joined.select(
        *("`" + name.replace("`", "``") + "`" for name in column_order)
    )


def sample_by_id(rows: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows by hashing ``doc_id``. Intended for narrow rows.

    Rows are prefiltered so that each partition does not send ``size`` rows to the single task that applies the limit.
    """
    sample_key = pmod(xxhash64("doc_id"), lit(1 << 53)) / (1 << 53)
    return (
        rows.filter(sample_key * rows.count() < 2 * size + 100)
        .orderBy(sample_key, "doc_id")
        .limit(size)
    )
