"""One day's whole cycle for every catalog feature: compute, store, sync online, record.

Features of one source table are computed and stored together, and all are synced together. A
feature that fails is found by halving the list it failed in (``featherlake.plans.isolation``), so
it neither stops the others nor costs a run for each of them.
"""

from __future__ import annotations

from collections.abc import Mapping
import datetime as dt
import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featherlake.functions import times, values
from featherlake.operators import audit, catalog as cat, features as feat
from featherlake.plans import sync
from featherlake.plans.isolation import run_by_halves
from featherlake.plans.materialize import SourceTable, validate_catalog
from featherlake.sources import generations, offline_store
from featherlake.sources.schemas import history_schema

REPORT = ("feature_id bigint, feature_name string, status string, rows_stored bigint, "
          "values_synced bigint, online_values_after bigint")


def declared_value(result: Column, kind: T.DataType, data_type: str) -> Column:
    """A transformation's result in the type its feature declares (boolean as 0 and 1). Text becomes
    a number only where it is a plain decimal once trimmed, truncated for whole numbers."""
    if data_type == "string":
        return values.as_text(result, kind)
    if isinstance(kind, T.StringType):
        if data_type == "float":
            return F.when(F.trim(result).rlike(values.DECIMAL_TEXT), F.trim(result).try_cast("double"))
        return values.text_to_int_truncated(result)
    return result.try_cast("double" if data_type == "float" else "int")


def run_day(catalog: DataFrame, sources: Mapping[str, SourceTable], online: DataFrame, day: str | dt.date,
            now: str | dt.datetime, root: str, run_id: str | None = None) -> DataFrame:
    """Run the cycle for ``day`` and report one row per catalog feature.

    ``status`` is 'synced'; 'missing' when the source has no rows of the day; 'failed' when the
    transformation is absent, of another form, fails, or does not give one value per row. The parts
    of the run lie under ``root``: ``offline`` (each feature's day, replaced), ``online`` (the updates
    of the online table, whose state before the first one is ``online``), ``catalog`` (with
    ``last_updated`` set for synced features) and ``materialization_log``.
    """
    spark, started = catalog.sparkSession, time.monotonic()
    entries = catalog.collect()  # one row per feature, each of which is planned here
    declared = {r["name"]: r["data_type"] for r in entries}
    stored_types = {f.name: f.dataType for f in history_schema(entries).fields}
    runnable, errors = validate_catalog(entries, sources)
    store = f"{root}/offline"

    def write(table: str, names: list[str]) -> None:
        source = sources[table]
        rows = source.frame.where(source.day == times.day_literal(day))
        wide = feat.expression_features(spark, rows, source.key, {n: runnable[table][n] for n in names})
        typed = wide.select("entity_id", *[
            declared_value(F.col(n), wide.schema[n].dataType, declared[n]).cast(stored_types[n]).alias(n) for n in names],
            times.ts_literal(now).alias("timestamp"), times.day_literal(day).alias("date"))
        long = feat.to_history_rows(typed, {n: stored_types[n] for n in names})
        offline_store.write_days(long.withColumn("seq", F.lit(None).cast("bigint")), store,
                                 replaced=[(n, day) for n in names])

    written: list[str] = []
    for table, definitions in runnable.items():
        _, failed = run_by_halves(list(definitions), lambda names: write(table, names))
        errors |= {name: str(error)[:500] for name, error in failed.items()}
        written += [n for n in definitions if n not in failed]

    rows, synced, after = {}, {}, {}
    if written:
        rows = {r["feature_name"]: r["row_count"] for r in offline_store.stored_partitions(spark, store).where(
            F.col("date") == times.day_literal(day)).collect()}
        result = sync.sync_day(offline_store.read_store(spark, store, history_schema(entries)), online, day, now,
                               f"{root}/online", written)
        synced = {r["feature_name"]: (r["status"], r["rows_synced"]) for r in result.status.collect()}
        errors |= {n: "the stored values could not be synced" for n, (status, _) in synced.items() if status == "failed"}
        online = result.online
    after = {r["feature_name"]: r["count"] for r in online.groupBy("feature_name").count().collect()}

    done = [n for n in written if n not in errors]
    generations.write_generation(cat.touch_last_updated(catalog, [n for n in done if rows.get(n)], now), f"{root}/catalog")
    seconds = time.monotonic() - started
    for status, names in (("success", done), ("failed", [n for n in declared if n not in done])):
        for name in names if status == "failed" else [None] if names else []:
            audit.append_log(audit.run_records(
                spark, names if name is None else [name], run_id, status, now, seconds,
                errors.get(name, "no transformation") if name else None), f"{root}/materialization_log")

    def report(entry) -> tuple:
        name = entry["name"]
        good = name in done
        status = "failed" if not good else "synced" if rows.get(name) else "missing"
        return (entry["id"], name, status, rows.get(name, 0) if good else 0,
                synced[name][1] if good else 0, after.get(name, 0))

    return spark.createDataFrame([report(e) for e in entries], REPORT)
