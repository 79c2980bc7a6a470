"""Materialization: compute features from raw extracts and write them to the offline store.

A run reads its input once, computes every feature in one projection, writes each
feature's partition day(s) with dynamic partition overwrite (other days untouched), then
records the run: ``last_updated`` in the catalog (a new catalog generation) and one
materialization_log row per feature with the measured duration. A failure logs a 'failed'
row per feature with the error and re-raises.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
import datetime as dt
import time
import traceback

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featherlake.functions import times, transformations
from featherlake.operators import audit, catalog as cat, features as feat, quality
from featherlake.operators import history as hist
from featherlake.plans.isolation import run_by_halves
from featherlake.session import legacy_casts
from featherlake.sources import generations, offline_store
from featherlake.sources.schemas import HISTORY_META, history_schema

CHURN_FEATURES = {"tenure_months": T.IntegerType(), "has_fiber_optic": T.IntegerType(),
                  "monthly_charges": T.DoubleType()}

# The definition-file features: name and SQL expression over the profile extract.
DEFINITION_FEATURES = {
    "numeric_age": "CAST(age AS INT)",
    "income_k": "CAST(income / 1000 AS FLOAT)",
    "is_premium": "CASE WHEN plan_type = 'premium' THEN 1 ELSE 0 END",
}


@dataclass
class RunTargets:
    """Where a run records itself; any of them may be None to skip that record."""
    catalog: DataFrame | None = None
    catalog_root: str | None = None
    log_path: str | None = None
    run_id: str | None = None


def _record(spark: SparkSession, targets: RunTargets, names: list[str], now, started: float,
            error: BaseException | None = None) -> None:
    duration = time.monotonic() - started
    if error is None and targets.catalog is not None and targets.catalog_root is not None:
        generations.write_generation(cat.touch_last_updated(targets.catalog, names, now),
                                     targets.catalog_root)
    if targets.log_path is not None:
        status = "success" if error is None else "failed"
        message = None if error is None else "".join(traceback.format_exception(error))
        audit.append_log(audit.run_records(spark, names, targets.run_id, status, now, duration,
                                           message), targets.log_path)


def run_and_record(spark: SparkSession, names: list[str], now, targets: RunTargets,
                   work: Callable[[], DataFrame]) -> DataFrame:
    """Run ``work`` (which writes the store) and record success or failure per feature."""
    started = time.monotonic()
    try:
        result = work()
    except Exception as error:
        _record(spark, targets, names, now, started, error)
        raise
    _record(spark, targets, names, now, started)
    return result


def churn_history_rows(extracts: DataFrame, stamp: Column, seq: Column | None = None) -> DataFrame:
    """History rows of the three churn features for extract rows with a key; ``date`` is the
    extract day and ``timestamp`` the given stamp. TotalCharges is cleaned but not written."""
    seq = F.lit(None) if seq is None else seq
    rows = extracts.where(F.col("customerID").isNotNull())
    wide = rows.select(F.col("customerID").alias("entity_id"),
                       *[c.alias(n) for n, c in feat.churn_features(rows).items()],
                       stamp.alias("timestamp"), F.col("extract_date").alias("date"), seq.cast("bigint").alias("seq"))
    return feat.to_history_rows(wide, CHURN_FEATURES, ("entity_id", "timestamp", "date", "seq"))


def materialize_churn_day(spark: SparkSession, extracts: DataFrame, day: str | dt.date,
                          now: str | dt.datetime, store_root: str,
                          targets: RunTargets = RunTargets()) -> DataFrame:
    """One extract day -> day ``day`` of tenure_months, has_fiber_optic and monthly_charges,
    stamped ``now``. A day without input rows becomes an empty day. Returns the day's rows
    read back from the store."""
    day = times.to_date(day)
    rows = churn_history_rows(extracts.where(F.col("extract_date") == times.day_literal(day)),
                              times.ts_literal(now))
    names = list(CHURN_FEATURES)

    def work():
        offline_store.write_days(rows, store_root, replaced=[(f, day) for f in names])
        return _read_day(spark, store_root, names, day)

    return run_and_record(spark, names, now, targets, work)


def _read_day(spark: SparkSession, store_root: str, names: list[str], day: dt.date,
              schema: T.StructType | None = None) -> DataFrame:
    stored = offline_store.read_store(spark, store_root, schema)
    return stored.where(F.col("feature_name").isin(*names) &
                        (F.col("date") == times.day_literal(day)))


def definition_history_rows(spark: SparkSession, profiles: DataFrame, stamp: Column,
                            day: dt.date, definitions: Mapping[str, str] = DEFINITION_FEATURES
                            ) -> DataFrame:
    """History rows of the definition-file features for profile rows updated on ``day``."""
    rows = profiles.where(F.col("account_id").isNotNull() &
                          (F.to_date("updated_at") == times.day_literal(day)))
    wide = feat.expression_features(spark, rows, "account_id", definitions)
    types = {f.name: f.dataType for f in wide.schema.fields if f.name in definitions}
    wide = wide.withColumn("timestamp", stamp).withColumn("date", times.day_literal(day))
    return feat.to_history_rows(wide, types).withColumn("seq", F.lit(None).cast("bigint"))


def materialize_definitions_day(spark: SparkSession, profiles: DataFrame, day: str | dt.date,
                                now: str | dt.datetime, store_root: str,
                                targets: RunTargets = RunTargets(),
                                definitions: Mapping[str, str] = DEFINITION_FEATURES) -> DataFrame:
    """Evaluate the definition file's expressions over profile rows of ``day`` and replace
    that day of each defined feature. Returns the day's rows read back."""
    day = times.to_date(day)
    rows = definition_history_rows(spark, profiles, times.ts_literal(now), day, definitions)
    names = list(definitions)

    def work():
        offline_store.write_days(rows, store_root, replaced=[(f, day) for f in names])
        return _read_day(spark, store_root, names, day, schema=None)

    return run_and_record(spark, names, now, targets, work)


@dataclass(frozen=True)
class SourceTable:
    """How a catalog source table is keyed and split into days."""
    frame: DataFrame
    key: str
    day: Column


def validate_catalog(catalog_rows: list, sources: Mapping[str, SourceTable]
                     ) -> tuple[dict[str, dict[str, str]], dict[str, str]]:
    """Split catalog rows into runnable {table: {feature: expression}} and rejected
    {feature: reason}; rows without a transformation are neither."""
    runnable: dict[str, dict[str, str]] = {}
    rejected: dict[str, str] = {}
    taken = {name.lower() for name in HISTORY_META}  # column names, which ignore case
    for row in catalog_rows:
        if row["transformation"] is None:
            continue
        if row["name"].lower() in taken:
            rejected[row["name"]] = "the name is taken by another column of the store"
            continue
        taken.add(row["name"].lower())
        parsed = transformations.parse(row["transformation"])
        table = row["source_table"]
        if parsed is None:
            rejected[row["name"]] = "not an expression or 'SELECT <expr> FROM <table>'"
        elif table not in sources or (parsed.table is not None and parsed.table != table):
            rejected[row["name"]] = f"unknown source table {parsed.table or table!r}"
        else:
            with legacy_casts(sources[table].frame.sparkSession):
                ok = transformations.resolves(sources[table].frame, parsed.expression)
            if ok:
                runnable.setdefault(table, {})[row["name"]] = parsed.expression
            else:
                rejected[row["name"]] = f"expression does not resolve over {table}"
    return runnable, rejected


def materialize_catalog_day(spark: SparkSession, catalog_rows: list,
                            sources: Mapping[str, SourceTable], day: str | dt.date,
                            now: str | dt.datetime, store_root: str,
                            log_path: str | None = None, run_id: str | None = None) -> DataFrame:
    """Run every catalog transformation over its source table's rows of ``day`` and write
    each runnable feature's day; returns long rows (feature_name, entity_id, value text,
    status 'ok', timestamp, date) with the transformations' own results as text, plus one
    'rejected' row (NULL entity) per feature whose transformation cannot run. The store gets
    the values in the types its readers expect. Features of one table are written together; if
    that fails, by halves, so a failing expression rejects its own feature alone."""
    day = times.to_date(day)
    stamp = times.ts_literal(now)
    runnable, rejected = validate_catalog(catalog_rows, sources)
    out = spark.createDataFrame([], "feature_name string, entity_id string, value string, "
                                    "status string, timestamp timestamp_ntz, date date")
    stored_types = {f.name: f.dataType for f in history_schema(catalog_rows).fields}

    def write(src: SourceTable, definitions: Mapping[str, str]) -> DataFrame:
        rows = src.frame.where(F.col(src.key).isNotNull() & (src.day == times.day_literal(day)))
        wide = feat.expression_features(spark, rows, src.key, definitions)
        types = {f.name: f.dataType for f in wide.schema.fields if f.name in definitions}
        wide = wide.withColumn("timestamp", stamp).withColumn("date", times.day_literal(day))
        long = feat.to_history_rows(wide, types).withColumn("seq", F.lit(None).cast("bigint"))
        long = long.withColumn("_text", hist.own_value_text(long, list(definitions))).checkpoint()
        names = list(definitions)
        typed = long.drop("_text").withColumns({n: F.col(n).try_cast(stored_types[n]) for n in names})
        started = time.monotonic()
        offline_store.write_days(typed, store_root, replaced=[(f, day) for f in names])
        # failures are logged once it is known which features they belong to
        _record(spark, RunTargets(log_path=log_path, run_id=run_id), names, now, started)
        return long.select("feature_name", "entity_id", F.col("_text").alias("value"),
                           F.lit("ok").alias("status"), "timestamp", "date")

    for table, definitions in runnable.items():
        done, failed = run_by_halves(list(definitions), lambda names: write(
            sources[table], {n: definitions[n] for n in names}))
        for rows in done:
            out = out.unionByName(rows)
        rejected |= {name: f"failed over {table}: {str(error)[:500]}" for name, error in failed.items()}
    if rejected and log_path is not None:
        records = [audit.run_records(spark, [name], run_id, "failed", now, 0.0, reason)
                   for name, reason in rejected.items()]
        log = records[0]
        for more in records[1:]:
            log = log.unionByName(more)
        audit.append_log(log, log_path)
    if rejected:
        bad = spark.createDataFrame([(n,) for n in rejected], "feature_name string").select(
            "feature_name", F.lit(None).cast("string").alias("entity_id"),
            F.lit(None).cast("string").alias("value"), F.lit("rejected").alias("status"),
            stamp.alias("timestamp"), times.day_literal(day).alias("date"))
        out = out.unionByName(bad)
    return out


def backfill_churn(spark: SparkSession, extracts: DataFrame, store_root: str,
                   offset: str = "23:59:59", now: str | dt.datetime | None = None,
                   log_path: str | None = None, run_id: str | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """Materialize the churn features for every extract day at once. Rows of day D are
    stamped D + ``offset`` (which must stay inside the day); only the (feature, day)
    partitions present in the input are replaced. Returns (history of the written days read
    back, rejected rows whose stamp is not on their day)."""
    h, m, s = (int(x) for x in offset.split(":"))
    stamp = F.col("extract_date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(h), F.lit(m), F.lit(s))
    rows = churn_history_rows(extracts, stamp)
    on_day = F.to_date("timestamp") == F.col("date")
    good, bad = rows.where(on_day), rows.where(~on_day | F.col("date").isNull())
    names = list(CHURN_FEATURES)
    targets = RunTargets(log_path=log_path, run_id=run_id)

    def work():
        offline_store.write_days(good, store_root)
        days = good.select("date").distinct()
        return offline_store.read_store(spark, store_root).where(
            F.col("feature_name").isin(*names)).join(days, "date", "left_semi")

    written = run_and_record(spark, names, now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                             targets, work)
    return written, bad


def replace_feature_day(spark: SparkSession, store_root: str, feature: str, day: str | dt.date,
                        rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace ``feature``'s partition ``day`` with ``rows`` (history layout), leaving other
    days alone. Rows stamped on another day (or not at all) are rejected, not written.
    Returns (the feature's history read back, rejected rows)."""
    day = times.to_date(day)
    rows = rows.where(F.col("feature_name") == F.lit(feature))
    on_day = F.col("timestamp").isNotNull() & (F.to_date("timestamp") == times.day_literal(day))
    good = rows.where(on_day).withColumn("date", times.day_literal(day))
    bad = rows.where(~on_day | F.col("timestamp").isNull())
    offline_store.write_days(good, store_root, replaced=[(feature, day)])
    return offline_store.read_feature(spark, store_root, feature), bad


def compact_store(spark: SparkSession, store_root: str,
                  schema: T.StructType | None = None) -> DataFrame:
    """Remove repeated rows from the store, rewriting only the (feature, day) partitions that
    hold any; other days are neither read for the rewrite nor touched. Returns rows removed
    per feature and day."""
    stored = offline_store.read_store(spark, store_root, schema)
    report = quality.duplicates_per_day(stored).collect()  # one row per affected day
    removed = spark.createDataFrame(report, "feature_name string, date date, rows_removed long")
    if not report:
        return removed
    # the affected days (a list no longer than features x days) prune the scan, and their
    # de-duplicated rows are checkpointed before the write replaces the files they came from
    days = F.broadcast(removed.select("feature_name", "date"))
    rows = (stored.join(days, ["feature_name", "date"], "left_semi")
            .dropDuplicates().checkpoint())
    offline_store.write_days(rows, store_root)
    return removed
