"""Jobs over raw extracts and the offline history. Each takes (spark, tables_dir, ...) where
``tables_dir`` holds the store's tables as ``<name>.parquet``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featherlake.functions import times, values
from featherlake.jobs.common import DEFAULT_CUTOFF, DEFAULT_DAY, DEFAULT_RUN_TIME
from featherlake.operators import features as feat
from featherlake.operators import history as hist
from featherlake.operators import quality, sketches
from featherlake.operators.drift import Period, drift_report
from featherlake.operators.intervals import validity_intervals
from featherlake.operators.parts import HOT_ROWS
from featherlake.plans import materialize, retrieval
from featherlake.session import new_work_dir
from featherlake.sources import offline_store
from featherlake.sources.schemas import CHURN_EXTRACTS, FEATURE_HISTORY
from featherlake.sources.tables import parse_csv_files, read_table, table_path

CSV_COLUMNS = ["customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService",
               "MultipleLines", "InternetService", "Contract", "PaperlessBilling", "PaymentMethod",
               "MonthlyCharges", "TotalCharges", "Churn"]
HISTORY_ROW = ["entity_id", "feature_name", "timestamp", "seq"]


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_history")


def scan_csv_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of delivered CSV extract files, typed by the declared schema and matched by header."""
    columns = T.StructType([f for f in CHURN_EXTRACTS.fields if f.name not in ("extract_date", "loaded_at")])
    files = spark.read.parquet(table_path(tables_dir, "churn_files"))
    return parse_csv_files(files.select("file_name", "content"), columns).select(
        "file_name", *CSV_COLUMNS)


def scan_churn_extract(spark: SparkSession, tables_dir: str,
                       observation: Observation | None = None) -> DataFrame:
    """The raw churn extract read with its declared schema, every row kept, TotalCharges
    parsed to a float. The number of rows whose non-blank TotalCharges text did not parse is
    observed while the result is computed (no extra pass): ``observation.get``."""
    raw = read_table(spark, tables_dir, "churn_extracts", CHURN_EXTRACTS)
    out = raw.select("customerID", "tenure", "MonthlyCharges",
                     values.decimal_text_to_float("TotalCharges").alias("TotalCharges"),
                     "InternetService", "extract_date", F.col("TotalCharges").alias("_raw"))
    blank = F.col("_raw").isNull() | (F.trim("_raw") == "")
    observation = observation or Observation("malformed_total_charges")
    out = out.observe(observation, F.count(F.when(~blank & F.col("TotalCharges").isNull(), 1))
                      .alias("malformed_total_charges"))
    return out.drop("_raw")


def project_feature(spark: SparkSession, tables_dir: str, column: str = "tenure",
                    feature: str = "tenure_months") -> DataFrame:
    """Raw extract -> (entity_id, <feature>), one row per extract row."""
    return feat.project_feature(read_table(spark, tables_dir, "churn_extracts"),
                                "customerID", column, feature)


def clean_total_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TotalCharges text -> float; blank and malformed text become NULL."""
    raw = read_table(spark, tables_dir, "churn_extracts")
    return raw.select("customerID", "TotalCharges",
                      values.decimal_text_to_float("TotalCharges").alias("total_charges"))


def indicator_feature(spark: SparkSession, tables_dir: str, column: str = "InternetService",
                      literal: str = "Fiber optic", feature: str = "has_fiber_optic") -> DataFrame:
    """1 where the raw column equals the literal exactly, else 0 (NULL included)."""
    raw = read_table(spark, tables_dir, "churn_extracts")
    return raw.select(F.col("customerID").alias("entity_id"),
                      values.indicator(column, literal).alias(feature))


def stamp_timestamp(spark: SparkSession, tables_dir: str,
                    now: str | dt.datetime = DEFAULT_RUN_TIME,
                    event_time: str | None = None) -> DataFrame:
    """Every extract row stamped with one run time, or with its own ``event_time`` column."""
    raw = read_table(spark, tables_dir, "churn_extracts")
    return feat.stamp(raw, now=now, event_time=event_time).select("customerID", "timestamp")


def filter_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows of the entities named in feature_requests (a semi-join).

    Each task holds its share of the entities and passes the history by them unsorted, so an entity
    with very many rows takes no memory."""
    entities = read_table(spark, tables_dir, "feature_requests").select("entity_id").distinct()
    return _history(spark, tables_dir).join(entities.hint("shuffle_hash"), "entity_id", "left_semi").select(*HISTORY_ROW)


def filter_cutoff(spark: SparkSession, tables_dir: str,
                  cutoff: str | dt.datetime | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """History rows stamped at or before the cutoff, whatever their partition day."""
    return (_history(spark, tables_dir).where(F.col("timestamp") <= times.ts_literal(cutoff))
            .select("entity_id", "feature_name", "timestamp", "date", "seq"))


def drop_null_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows whose own feature value is not NULL."""
    h = _history(spark, tables_dir)
    return h.where(~hist.own_value_is_null(h)).select(*HISTORY_ROW)


def unpivot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide per-entity rows -> one text row per feature."""
    raw = read_table(spark, tables_dir, "churn_extracts").withColumnRenamed("customerID", "entity_id")
    return feat.unpivot_to_text(raw, {"tenure_months": "tenure",
                                      "monthly_charges": "MonthlyCharges",
                                      "customer_gender": "gender"})


def expression_features(spark: SparkSession, tables_dir: str,
                        definitions: dict[str, str] | None = None) -> DataFrame:
    """The definition file's named SQL expressions over the profile extract, one pass."""
    profiles = read_table(spark, tables_dir, "profile_extracts")
    return feat.expression_features(spark, profiles, "account_id",
                                    definitions or materialize.DEFINITION_FEATURES)


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog transformations of the form 'SELECT <expr> FROM churn_extracts', with the
    entity key added back."""
    catalog_rows = read_table(spark, tables_dir, "feature_catalog").collect()
    churn = read_table(spark, tables_dir, "churn_extracts")
    return feat.catalog_select_features(spark, churn, "churn_extracts", "customerID", catalog_rows)


def cast_int_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age text -> integer, truncated toward zero; malformed text becomes NULL."""
    p = read_table(spark, tables_dir, "profile_extracts")
    return p.select("account_id", "age", values.text_to_int_truncated("age").alias("numeric_age"))


def scale_feature(spark: SparkSession, tables_dir: str, divisor: float = 1000) -> DataFrame:
    """Yearly income in thousands as a 32-bit float."""
    p = read_table(spark, tables_dir, "profile_extracts")
    return p.select("account_id", values.scaled_float("income", divisor).alias("income_k"))


def lookup_as_of(spark: SparkSession, tables_dir: str, feature: str = "monthly_charges",
                 day: str | dt.date = dt.date(2024, 2, 15)) -> DataFrame:
    """Each requested entity's newest value of one feature at or before 00:00 of a day."""
    return retrieval.lookup_as_of(_history(spark, tables_dir),
                                  read_table(spark, tables_dir, "feature_requests"),
                                  feature, times.to_date(day))


def lookup_exact_date(spark: SparkSession, tables_dir: str, feature: str = "monthly_charges",
                      day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Each requested entity's value of one feature from exactly one partition day."""
    return retrieval.lookup_exact_date(_history(spark, tables_dir),
                                       read_table(spark, tables_dir, "feature_requests"),
                                       feature, day)


def snapshot_as_of(spark: SparkSession, tables_dir: str,
                   cutoff: str | dt.datetime = DEFAULT_CUTOFF,
                   features: list[str] | None = None) -> DataFrame:
    """Wide table of every entity's newest value of each listed feature as of one cutoff."""
    features = features or ["tenure_months", "has_fiber_optic", "monthly_charges", "is_churned"]
    return retrieval.snapshot_as_of(_history(spark, tables_dir), features, cutoff)


def latest_row(spark: SparkSession, tables_dir: str,
               cutoff: str | dt.datetime = dt.datetime(2024, 3, 1)) -> DataFrame:
    """Newest row per entity and feature at or before a cutoff."""
    return retrieval.newest_per_key(_history(spark, tables_dir), cutoff)


def feature_validity_intervals(spark: SparkSession, tables_dir: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Every value once, with the time span in which it held and the number of times it was written."""
    return validity_intervals(_history(spark, tables_dir), hot_rows)


def feature_drift_report(spark: SparkSession, tables_dir: str,
                         baseline: Period = ("2024-01-01", "2024-01-31"),
                         current: Period = ("2024-03-01", "2024-03-31"), hot_rows: int = HOT_ROWS) -> DataFrame:
    """How far each feature's values of the current period have moved from those of the baseline."""
    return drift_report(_history(spark, tables_dir), baseline, current, hot_rows)


def latest_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature's newest partition day."""
    h = _history(spark, tables_dir).where(F.col("feature_name").isNotNull())
    return h.groupBy("feature_name").agg(F.max("date").alias("last_date"))


def list_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features present in the offline history."""
    h = _history(spark, tables_dir).where(F.col("feature_name").isNotNull())
    return h.select("feature_name").distinct()


def list_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature's partition days that hold rows, with their row counts."""
    h = _history(spark, tables_dir).where(F.col("feature_name").isNotNull())
    return h.groupBy("feature_name", "date").agg(F.count(F.lit(1)).alias("row_count"))


def scan_feature_partition(spark: SparkSession, tables_dir: str, feature: str = "monthly_charges",
                           day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """One feature's rows filed under one partition day, values as text."""
    h = _history(spark, tables_dir)
    rows = h.where((F.col("feature_name") == F.lit(feature)) & (F.col("date") == times.day_literal(day)))
    return rows.select("entity_id", hist.own_value_text(rows, [feature]).alias("value"),
                       "timestamp", "seq")


def scan_feature_history(spark: SparkSession, tables_dir: str,
                         feature: str = "monthly_charges") -> DataFrame:
    """All days of one feature's history, values as text."""
    h = _history(spark, tables_dir)
    rows = h.where(F.col("feature_name") == F.lit(feature))
    return rows.select("entity_id", hist.own_value_text(rows, [feature]).alias("value"),
                       "timestamp", "date", "seq")


def stringify_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-NULL history value rendered as its online text."""
    h = _history(spark, tables_dir)
    rows = h.where(~hist.own_value_is_null(h))
    return rows.select("seq", "feature_name", hist.own_value_text(rows).alias("value_text"))


def partition_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each partition day with its folder name and midnight."""
    days = _history(spark, tables_dir).select("date").where(F.col("date").isNotNull()).distinct()
    return days.select("date", times.partition_folder("date").alias("folder"),
                       times.midnight("date").alias("midnight"))


def approx_entities_per_feature_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct entities per feature and partition day."""
    return sketches.entities_per_feature_day(_history(spark, tables_dir))


def late_row_quarantine(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Classify every history row; valid rows are written to a clean history store and the
    rest to a quarantine table beside it. Returns the classification."""
    out_root = out_root or new_work_dir(spark, "quarantine")
    # classified once and stored reliably; both writes and the result read that copy
    classified = quality.quarantine_reason(_history(spark, tables_dir)).checkpoint()
    valid = classified.where(F.col("reason").isNull()).drop("reason")
    offline_store.write_days(valid, f"{out_root}/history")
    classified.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(
        f"{out_root}/quarantine")
    return classified.select("seq", "feature_name", "entity_id", "timestamp", "date", "reason")


def history_dedup_compaction(spark: SparkSession, tables_dir: str,
                             store_root: str | None = None) -> DataFrame:
    """Load the history into a store, rewrite only the days holding repeated rows, and
    return the de-duplicated history read back."""
    store_root = store_root or new_work_dir(spark, "compaction")
    offline_store.bulk_load(_history(spark, tables_dir), store_root)
    materialize.compact_store(spark, store_root, FEATURE_HISTORY)
    stored = offline_store.read_store(spark, store_root, FEATURE_HISTORY)
    return stored.select("entity_id", "feature_name", "timestamp", "date", "seq")


def write_offline_day(spark: SparkSession, tables_dir: str, feature: str = "monthly_charges",
                      day: str | dt.date = DEFAULT_DAY, store_root: str | None = None) -> DataFrame:
    """Replace one feature's day with its rows stamped on that day; other days stay."""
    store_root = store_root or new_work_dir(spark, "offline")
    h = _history(spark, tables_dir).where(F.col("feature_name") == F.lit(feature))
    offline_store.bulk_load(h, store_root)
    written, _rejected = materialize.replace_feature_day(spark, store_root, feature, day, h)
    return written.select("entity_id", hist.own_value_text(written, [feature]).alias("value"),
                          "timestamp", "date")
