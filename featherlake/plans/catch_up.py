"""Catching up with late extracts: rewrite the days they belong to, and no others.

An extract row belongs to its ``extract_date`` but may be loaded days later. The load times tell
which days have changed since the last run; those are computed anew from all rows loaded so far and
replace the stored ones. Days whose content is the same already are left alone, so a run may be
repeated, also after it was cut off half-way.

Stored rows are stamped with their load time, and ``seq`` is a hash of the extract row's values, by
which the features of one extract row find each other again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlake.functions import times
from featherlake.plans.materialize import CHURN_FEATURES, churn_history_rows
from featherlake.sources import fs, offline_store


def changed_days(extracts: DataFrame, since: str | dt.datetime | None, until: str | dt.datetime) -> list[dt.date]:
    """Extract days with rows loaded after ``since`` (from the start, if None) and up to ``until``."""
    loaded = F.col("loaded_at") <= times.ts_literal(until)
    if since is not None:
        loaded &= F.col("loaded_at") > times.ts_literal(since)
    return sorted(r[0] for r in extracts.where(loaded & F.col("extract_date").isNotNull())
                  .select("extract_date").distinct().collect())  # one row per day


def _contents(rows: DataFrame) -> dict[dt.date, tuple]:
    """Per day, its number of rows and a sum that depends on every row but not on their order."""
    row = F.xxhash64("entity_id", "feature_name", "timestamp", "seq").cast("decimal(38,0)")
    return {r["date"]: (r["n"], r["s"]) for r in rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(row).alias("s")).collect()}


def catch_up(extracts: DataFrame, store_root: str, since: str | dt.datetime | None,
             until: str | dt.datetime) -> tuple[list[dt.date], list[dt.date]]:
    """Bring the churn features of ``store_root`` up to what was loaded by ``until``, where the last
    run went up to ``since``. Returns the affected days and those of them that had to be written."""
    spark = extracts.sparkSession
    days = changed_days(extracts, since, until)
    if not days:
        return [], []
    known = extracts.where((F.col("loaded_at") <= times.ts_literal(until)) & F.col("extract_date").isin(days))
    rows = churn_history_rows(known, F.col("loaded_at"), seq=F.xxhash64("tenure", "InternetService", "MonthlyCharges"))
    stale = days
    if fs.exists(spark, store_root):
        held = offline_store.read_store(spark, store_root).where(
            F.col("feature_name").isin(*CHURN_FEATURES) & F.col("date").isin(days))
        wanted, stored = _contents(rows), _contents(held)
        stale = [day for day in days if wanted.get(day) != stored.get(day)]
    if stale:
        offline_store.write_days(rows.where(F.col("date").isin(stale)), store_root,
                                 replaced=[(f, day) for f in CHURN_FEATURES for day in stale])
    return days, stale


def stored_extract_rows(spark: SparkSession, store_root: str, days: list[dt.date]) -> DataFrame:
    """The churn features of ``days`` side by side, one row per extract row, repeated rows repeated."""
    features = list(CHURN_FEATURES)
    stored = offline_store.read_store(spark, store_root).where(
        F.col("feature_name").isin(*features) & F.col("date").isin(days))
    # rows that agree in all of these are copies of one extract row
    wide = stored.groupBy("entity_id", "date", "timestamp", "seq").agg(
        *[F.max(f).alias(f) for f in features],
        F.count(F.when(F.col("feature_name") == features[0], 1)).cast("int").alias("_copies"))
    return wide.withColumn("_copies", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).drop("_copies", "seq")
