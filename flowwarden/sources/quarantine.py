"""Split flows into valid and quarantine tables by IP address validity, in a single pass."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from flowwarden.operators.normalize import with_address_kinds
from flowwarden.sources import filesystem
from flowwarden.sources.filesystem import ManagedFolder, join

_ADDRESS_KIND_COLUMNS = {"src_kind": "src_ip", "dst_kind": "dst_ip"}
_PARTITION_PATHS = {
    "valid": "quarantined=false/src_kind=any/dst_kind=any",
    "quarantine": "quarantined=true",
}


def write_with_quarantine(flows: DataFrame, output_dir: str) -> DataFrame:
    """Write ``valid`` (rows unchanged) and ``quarantine``; return their union with ``with_address_kinds`` columns."""
    spark = flows.sparkSession
    flagged = with_address_kinds(flows)
    with ManagedFolder(spark, output_dir, "_draft") as staging_dir:
        staged = flagged.withColumns(
            {
                kind: expr(f"if(quarantined, {kind}, 'any')")
                for kind in _ADDRESS_KIND_COLUMNS
            }
        )
        staged.write.partitionBy("quarantined", *_ADDRESS_KIND_COLUMNS).parquet(
            staging_dir
        )
        for table_name, partition_path in _PARTITION_PATHS.items():
            filesystem.make_folder(spark, join(staging_dir, partition_path))
            filesystem.publish(
                spark, join(staging_dir, partition_path), join(output_dir, table_name)
            )

    # These addresses are already validated, so a colon is enough to distinguish IPv6 from IPv4.
    kinds = {
        kind: expr(f"if(contains({ip_col}, ':'), 'ipv6', 'ipv4')")
        for kind, ip_col in _ADDRESS_KIND_COLUMNS.items()
    }
    valid = (
        spark.read.schema(flows.schema)
        .parquet(join(output_dir, "valid"))
        .withColumns(kinds)
    )
    quarantine = spark.read.schema(valid.schema).parquet(join(output_dir, "quarantine"))
    return valid.withColumn("quarantined", lit(False)).unionByName(
        quarantine.withColumn("quarantined", lit(True))
    )
