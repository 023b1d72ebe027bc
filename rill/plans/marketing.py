"""App marketing jobs: event counts per behaviour and per behaviour and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.operators.aggregates import behavior_channel_counts, behavior_counts
from rill.sources.tables import marketing


def app_behavior_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of app events per behaviour (download, install, update, uninstall)."""
    return behavior_counts(marketing(spark, base_dir))


def app_behavior_channel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of app events per behaviour and channel, labelled ``behaviour_channel``."""
    return behavior_channel_counts(marketing(spark, base_dir))


def channel_install_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel: installs, those that the user removed next, and the share that stayed.

    An install is removed if the user's next install or uninstall, whatever its channel, is an uninstall; at equal times the uninstall counts.
    """
    rows = marketing(spark, base_dir).distinct().where(F.col("behavior").isin("install", "uninstall"))
    later = Window.partitionBy("user_id").orderBy("ts").rangeBetween(1, Window.unboundedFollowing)
    following = F.min(F.struct("ts", (F.col("behavior") == "install").alias("install"))).over(later)
    installs = rows.withColumn("following", following).where("behavior = 'install'")
    counts = installs.groupBy("channel").agg(F.count(F.lit(1)).alias("installs"), F.count_if(~F.col("following.install")).alias("removed"))
    return counts.withColumn("kept_share", (F.col("installs") - F.col("removed")) / F.col("installs"))


APP_BEHAVIOR_COUNTS_SQL = "SELECT behavior, count(*) AS cnt FROM marketing_events GROUP BY behavior"

APP_BEHAVIOR_CHANNEL_COUNTS_SQL = """
SELECT behavior, channel, behavior || '_' || channel AS label, count(*) AS cnt
FROM marketing_events GROUP BY behavior, channel
"""

CHANNEL_INSTALL_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT * FROM marketing_events WHERE behavior IN ('install', 'uninstall')),
t AS (SELECT user_id, ts, bool_or(behavior = 'uninstall') AS gone FROM d GROUP BY ALL),
n AS (SELECT user_id, ts, lead(gone) OVER (PARTITION BY user_id ORDER BY ts) AS gone FROM t)
SELECT channel, count(*) AS installs, count(*) FILTER (gone) AS removed,
       (count(*) - count(*) FILTER (gone)) / count(*) AS kept_share
FROM d JOIN n USING (user_id, ts) WHERE behavior = 'install' GROUP BY channel
"""
