"""Approximate statistics with bounded memory per group, merged across tasks.

``approx_count_distinct`` is HyperLogLog++ and ``percentile_approx`` a mergeable quantile
summary: both are two-phase aggregates, so each task keeps a fixed-size sketch per group and
a hot group never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (precision 2^14 registers).
DISTINCT_RSD = 0.01
# Quantile accuracy: the rank error is at most group size / accuracy.
PERCENTILE_ACCURACY = 10_000


def entities_per_feature_day(history: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL entity_id per (feature_name, date)."""
    return (history.where(F.col("feature_name").isNotNull())
            .groupBy("feature_name", "date")
            .agg(F.approx_count_distinct("entity_id", rsd).alias("entities_approx")))


def freshness_percentiles(log: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median and tail freshness of online retrievals with a known freshness, per feature."""
    rows = log.where((F.col("source") == F.lit("online")) & F.col("freshness_seconds").isNotNull())
    q = F.percentile_approx("freshness_seconds", [0.5, 0.95, 0.99], accuracy)
    return (rows.groupBy("feature_name")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("feature_name", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))
