"""Data-quality and serving-health checks over the offline and online stores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlake.functions import times
from featherlake.operators import history as hist
from featherlake.operators.joins import broadcast_if_small


def duplicates_per_day(history: DataFrame) -> DataFrame:
    """Rows a de-duplication removes, per feature and partition day (only days with any).
    One aggregation over whole rows; copies are pre-counted in each task before the shuffle."""
    copies = history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return (copies.groupBy("feature_name", "date")
            .agg(F.sum(F.col("_n") - 1).alias("rows_removed")))


def quarantine_reason(history: DataFrame) -> DataFrame:
    """Add ``reason``: 'null_entity', 'null_timestamp', 'late' (stamp on a day before its
    partition), 'early' (after), or NULL for a valid row."""
    stamp_day = F.to_date("timestamp")
    reason = (F.when(F.col("entity_id").isNull(), "null_entity")
              .when(F.col("timestamp").isNull(), "null_timestamp")
              .when(stamp_day < F.col("date"), "late")
              .when(stamp_day > F.col("date"), "early"))
    return history.withColumn("reason", reason)


def consistency(online: DataFrame, history: DataFrame, numeric_features: list[str]) -> DataFrame:
    """Each online value next to the newest non-NULL offline value of its key, with status
    'match' (equal text, or equal numbers for numeric features), 'offline_missing' or
    'mismatch'. Offline rows need an entity and a feature name; a row without a stamp ranks
    below every stamped row of its key."""
    rows = history.where(F.col("entity_id").isNotNull() & F.col("feature_name").isNotNull())
    rows = rows.where(~hist.own_value_is_null(rows))
    newest = hist.newest_values(rows).withColumnRenamed("value", "offline_value")
    joined = online.join(newest.select("entity_id", "feature_name", "offline_value"),
                         ["entity_id", "feature_name"], "left")
    on_num = F.col("value").try_cast("double")
    off_num = F.col("offline_value").try_cast("double")
    numeric = F.col("feature_name").isin(*numeric_features)
    same = (F.col("value") == F.col("offline_value")) | (
        numeric & on_num.isNotNull() & off_num.isNotNull() & (on_num == off_num))
    status = (F.when(F.col("offline_value").isNull(), "offline_missing")
              .when(same, "match").otherwise("mismatch"))
    return joined.select("entity_id", "feature_name", F.col("value").alias("online_value"),
                         "offline_value", status.alias("status"))


def stale_values(online: DataFrame, ttl: DataFrame, now: str | dt.datetime) -> DataFrame:
    """Online values written more than their feature's TTL before ``now`` (exactly TTL old
    is not stale; features without a TTL never are)."""
    ts = times.ts_literal(now)
    limits = broadcast_if_small(ttl.where(F.col("ttl_days").isNotNull()))
    joined = online.join(limits, "feature_name", "inner")
    return (joined.where(F.col("synced_at") < times.days_before(ts, F.col("ttl_days")))
            .select("entity_id", "feature_name", "synced_at", "ttl_days",
                    (times.seconds_between(ts, F.col("synced_at")) / 86400.0).alias("age_days")))


def coverage(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Per catalog feature: history rows, first and last partition day, entities holding a
    non-NULL value, and whether it is materialized at all."""
    has_value = ~hist.own_value_is_null(history)
    per_feature = history.groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct(F.when(has_value, F.col("entity_id"))).alias("entities"))
    joined = catalog.select(F.col("name")).join(
        per_feature, catalog["name"] == per_feature["feature_name"], "left")
    rows = F.coalesce(F.col("history_rows"), F.lit(0)).cast("bigint")
    return joined.select("name", rows.alias("history_rows"), "first_date", "last_date",
                         F.coalesce(F.col("entities"), F.lit(0)).cast("bigint").alias("entities"),
                         (rows > 0).alias("materialized"))
