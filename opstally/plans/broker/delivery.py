"""Message delivery metrics computed from broker frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opstally.operators import latency
from opstally.sources.tables import read_table


def queue_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message latency from producer to first delivery, by queue and hour.

    The median, 99th percentile and maximum are exact observed values, with no interpolation.
    """
    frames = read_table(spark, data_dir, "queue_messages")
    return latency.compute_hourly_latency(latency.get_first_deliveries(frames))
