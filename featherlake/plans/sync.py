"""Offline-to-online sync: copy one partition day of feature values into the online table.

Per feature and day, the newest non-NULL value of each entity replaces the stored value
(NULLs never delete; keys not in the day survive). All features of a day are upserted together, as
one update of the online table that writes only the day's values.
"""

from __future__ import annotations

from dataclasses import dataclass
import datetime as dt
from functools import reduce
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlake.functions import times
from featherlake.operators import history as hist
from featherlake.operators import online as onl
from featherlake.plans.isolation import run_by_halves
from featherlake.sources import fs, generations


BATCH_SCHEMA = "entity_id string, feature_name string, value string, timestamp timestamp_ntz, seq bigint"


@dataclass
class SyncResult:
    online: DataFrame      # the online table after the sync
    status: DataFrame      # feature_name, status, rows_synced
    generation: str | None  # the folder of the update, None where the day has no rows


def day_rows(history: DataFrame, day: str | dt.date, features: list[str] | None = None) -> DataFrame:
    rows = history.where(F.col("date") == times.day_literal(day))
    if features is not None:
        rows = rows.where(F.col("feature_name").isin(*features))
    return rows


def sync_day(history: DataFrame, online: DataFrame, day: str | dt.date, now: str | dt.datetime,
             online_root: str, features: list[str] | None = None) -> SyncResult:
    """Sync ``features`` (default: every feature found in ``history``) for partition ``day`` into the
    table at ``online_root``; ``online`` is that table before its first update.

    Status per feature: 'synced' when it has rows on the day (even if all are NULL), 'failed'
    when they cannot be read or typed, 'missing' otherwise; rows_synced counts the online rows
    written for it. All features are read together; only if that fails, by halves, so one
    bad feature does not stop the others. A day without
    any rows leaves the table unchanged (no new generation is written).

    History is read twice: one aggregation finds the features and their row counts on the
    day (one row per feature comes back), and the batch itself is computed once and
    checkpointed, so its count and the upsert reuse it.
    """
    spark = history.sparkSession
    named = history.where(F.col("feature_name").isNotNull())
    if features is not None:
        named = named.where(F.col("feature_name").isin(*features))
    on_day = F.col("date") == times.day_literal(day)
    found = {r["feature_name"]: r["_rows"] for r in named.groupBy("feature_name").agg(
        F.count(F.when(on_day, 1)).alias("_rows")).collect()}
    features = list(found) if features is None else features
    batch, failed = _readable_batch(history, day, now, features)
    written = {r["feature_name"]: r["_n"] for r in batch.groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("_n")).collect()}
    status = spark.createDataFrame(
        [(f, "failed" if f in failed else "synced" if found.get(f, 0) > 0 else "missing", written.get(f, 0))
         for f in features],
        "feature_name string, status string, rows_synced bigint")
    if sum(found.get(f, 0) for f in features if f not in failed) == 0:
        return SyncResult(onl.read_online(spark, online_root, online), status, None)
    path = onl.upsert(batch, online_root)
    return SyncResult(onl.read_online(spark, online_root, online), status, path)


def _readable_batch(history: DataFrame, day: str | dt.date, now: str | dt.datetime,
                    features: list[str]) -> tuple[DataFrame, set[str]]:
    """The day's online rows, stored, and the features whose rows could not be computed."""
    def batch_of(names: list[str]) -> DataFrame:
        return onl.sync_batch(day_rows(history, day, names), synced_at=now, features=names).checkpoint()

    done, failed = run_by_halves(features, batch_of)
    return reduce(DataFrame.unionByName, done or [batch_of([])]), set(failed)


def replay_days(history: DataFrame, online: DataFrame, online_root: str,
                days: list[dt.date] | None = None, sync_time: str = "23:00:00") -> DataFrame:
    """Sync every feature day after day in date order, starting from ``online``; day Di is
    written with synced_at = Di ``sync_time`` and committed as an update named after the days
    up to Di. A rerun resumes after the last committed day; a day inserted later is applied,
    and the days after it once more, so later days still win. Returns the final online table.

    The newest non-NULL row of every (entity, feature, day) is computed once, in one
    aggregation, and written as a table partitioned by day; each daily step copies its day. Updates
    are merged with the last day alone, so a value is not written again for each merge in between.
    """
    spark = history.sparkSession
    if days is None:
        days = sorted(r[0] for r in history.select("date").where(F.col("date").isNotNull())
                      .distinct().collect())
    names = ["replay " + " ".join(map(str, days[:i])) for i in range(1, len(days) + 1)]
    done = sum(generations.applied_path(spark, online_root, name) is not None for name in names)
    if done < len(days):
        rows = hist.keyed(history).where(F.col("feature_name").isNotNull())
        rows = rows.where(~hist.own_value_is_null(rows))
        batches = hist.newest_values(rows, ("entity_id", "feature_name", "date"))
        # a fresh staging folder per run: the day batches are recomputed, never overwritten
        batch_root = f"{online_root.rstrip('/')}/_batches-{uuid.uuid4().hex[:12]}"
        batches.hint("rebalance", "date").write.mode("errorifexists").partitionBy("date").parquet(batch_root)
    for day, name in list(zip(days, names))[done:]:
        day_path = f"{batch_root}/date={day}"
        batch = (spark.read.schema(BATCH_SCHEMA).parquet(day_path) if fs.exists(spark, day_path)
                 else spark.createDataFrame([], BATCH_SCHEMA))
        onl.upsert(batch.withColumn("synced_at", times.ts_literal(f"{day} {sync_time}")), online_root, name,
                   merging=day == days[-1])
    return onl.read_online(spark, online_root, online)
