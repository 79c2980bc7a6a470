"""Materialization jobs: raw extracts to the offline store, with catalog and log upkeep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlake.functions import times
from featherlake.jobs.common import DEFAULT_DAY, DEFAULT_RUN_TIME
from featherlake.plans import catch_up, daily
from featherlake.plans import materialize as mat
from featherlake.session import new_work_dir
from featherlake.sources.tables import read_table

CHURN_OUTPUT = ["entity_id", "feature_name", "tenure_months", "has_fiber_optic",
                "monthly_charges", "timestamp", "date"]


def materialize_churn_features(spark: SparkSession, tables_dir: str, day: str | dt.date = DEFAULT_DAY,
                               now: str | dt.datetime = DEFAULT_RUN_TIME, run_id: str | None = None,
                               root: str | None = None) -> DataFrame:
    """One extract day -> the three churn features' day in the store; the catalog gets
    last_updated = now and the log one success row per feature."""
    root = root or new_work_dir(spark, "materialize")
    targets = mat.RunTargets(catalog=read_table(spark, tables_dir, "feature_catalog"),
                             catalog_root=f"{root}/catalog",
                             log_path=f"{root}/materialization_log",
                             run_id=run_id or f"churn-{dt.date.fromisoformat(str(day))}")
    rows = mat.materialize_churn_day(spark, read_table(spark, tables_dir, "churn_extracts"),
                                     day, now, f"{root}/offline", targets)
    return rows.select(*CHURN_OUTPUT)


def materialize_definition_features(spark: SparkSession, tables_dir: str,
                                    day: str | dt.date = DEFAULT_DAY,
                                    now: str | dt.datetime = DEFAULT_RUN_TIME,
                                    root: str | None = None) -> DataFrame:
    """The definition-file expressions over one day of profile rows, written as that day of each
    feature; one log row per feature."""
    root = root or new_work_dir(spark, "materialize")
    targets = mat.RunTargets(log_path=f"{root}/materialization_log",
                             run_id=f"definitions-{dt.date.fromisoformat(str(day))}")
    rows = mat.materialize_definitions_day(spark, read_table(spark, tables_dir, "profile_extracts"),
                                           day, now, f"{root}/offline", targets)
    return rows.select("entity_id", "feature_name", "numeric_age", "income_k", "is_premium",
                       "timestamp", "date")


def catalog_sources(spark: SparkSession, tables_dir: str) -> dict[str, mat.SourceTable]:
    """The tables catalog transformations may read, with their key and day columns."""
    return {
        "churn_extracts": mat.SourceTable(read_table(spark, tables_dir, "churn_extracts"),
                                          "customerID", F.col("extract_date")),
        "profile_extracts": mat.SourceTable(read_table(spark, tables_dir, "profile_extracts"),
                                            "account_id", F.to_date("updated_at")),
    }


def materialize_catalog_features(spark: SparkSession, tables_dir: str,
                                 day: str | dt.date = DEFAULT_DAY,
                                 now: str | dt.datetime = DEFAULT_RUN_TIME,
                                 root: str | None = None) -> DataFrame:
    """Every catalog transformation over its source table's rows of one day, written to the store;
    rejected transformations are reported and logged."""
    root = root or new_work_dir(spark, "materialize")
    rows = read_table(spark, tables_dir, "feature_catalog").collect()
    return mat.materialize_catalog_day(spark, rows, catalog_sources(spark, tables_dir), day, now,
                                       f"{root}/offline", log_path=f"{root}/materialization_log",
                                       run_id=f"catalog-{dt.date.fromisoformat(str(day))}")


def backfill_feature_history(spark: SparkSession, tables_dir: str, offset: str = "23:59:59",
                             root: str | None = None) -> DataFrame:
    """The churn features for every extract day in one run, each day stamped inside itself and
    replacing only the days written."""
    root = root or new_work_dir(spark, "backfill")
    written, _rejected = mat.backfill_churn(spark, read_table(spark, tables_dir, "churn_extracts"),
                                            f"{root}/offline", offset,
                                            log_path=f"{root}/materialization_log",
                                            run_id="backfill")
    return written.select(*CHURN_OUTPUT)


def catch_up_late_extracts(spark: SparkSession, tables_dir: str,
                           last_run: str | dt.datetime = dt.datetime(2024, 2, 15),
                           this_run: str | dt.datetime = dt.datetime(2024, 3, 1),
                           root: str | None = None) -> DataFrame:
    """Days that got extract rows since the last run, computed anew and replaced in the store; returns
    their full content, with the rows that are new since then marked ``added``."""
    root = root or new_work_dir(spark, "catch-up")
    extracts = read_table(spark, tables_dir, "churn_extracts")
    catch_up.catch_up(extracts, f"{root}/offline", None, last_run)
    days, _written = catch_up.catch_up(extracts, f"{root}/offline", last_run, this_run)
    rows = catch_up.stored_extract_rows(spark, f"{root}/offline", days)
    return rows.select("entity_id", "date", "tenure_months", "has_fiber_optic", "monthly_charges",
                       (F.col("timestamp") > times.ts_literal(last_run)).alias("added"))


def daily_feature_run(spark: SparkSession, tables_dir: str, day: str | dt.date = DEFAULT_DAY,
                      now: str | dt.datetime = DEFAULT_RUN_TIME, root: str | None = None) -> DataFrame:
    """One day's whole cycle for every catalog feature: computed from the raw extracts, stored, synced
    online and recorded; returns a report with one row per feature."""
    return daily.run_day(read_table(spark, tables_dir, "feature_catalog"), catalog_sources(spark, tables_dir),
                         read_table(spark, tables_dir, "online_values"), day, now,
                         root or new_work_dir(spark, "daily"), run_id=f"daily-{times.to_date(day)}")
