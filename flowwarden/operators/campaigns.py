"""Group related attackers and targets into campaigns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, count, when

from flowwarden.operators.components import connected_components
from flowwarden.operators.skew import salted_join
from flowwarden.schema import ALERT_KEY
from flowwarden.workspace import checkpoint


def assign_campaigns(alert_log: DataFrame) -> DataFrame:
    """Assign each host in the alert log to a campaign: its connected component in the alert graph."""
    pairs = checkpoint(
        alert_log.select(*ALERT_KEY)
        .distinct()
        .groupBy("src_ip", "dst_ip")
        .agg(count("*").alias("alerts"))
    )
    is_attacker = col("attacks")
    role = (
        when(bool_and(is_attacker), "attacker")
        .when(bool_or(is_attacker), "both")
        .otherwise("target")
    )
    members = checkpoint(
        pairs.selectExpr(
            "stack(2, src_ip, true, alerts, dst_ip, false, 0L) AS (host, attacks, alerts)"
        )
        .groupBy("host")
        .agg(role.alias("host_role"), F.sum("alerts").alias("alerts"))
        .join(connected_components(pairs), "host", "left")
        .select(
            col("host").alias("host_ip"),
            coalesce("root", "host").alias("campaign_id"),
            "host_role",
            "alerts",
        )
    )
    sizes = members.groupBy("campaign_id").agg(
        count("*").alias("host_count"), F.sum("alerts").alias("alert_count")
    )
    return salted_join(
        members, sizes, ["campaign_id"], size="host_count", spread_by="host_ip"
    ).select("host_ip", "campaign_id", "host_role", "host_count", "alert_count")
