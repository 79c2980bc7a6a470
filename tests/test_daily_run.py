"""The daily cycle: one failing feature leaves the others, the store, the online table and the log
as they should be."""

import datetime as dt

from pyspark.sql import functions as F

from featherlake.jobs.materialize import catalog_sources
from featherlake.plans import daily
from featherlake.sources import generations, offline_store
from featherlake.sources.schemas import FEATURE_CATALOG, MATERIALIZATION_LOG, history_schema
from featherlake.sources.tables import read_table
from featherlake.operators import online as onl

from conftest import data_dir

DAY, NOW = dt.date(2024, 2, 1), dt.datetime(2024, 2, 2, 6)


def test_one_failure_leaves_the_others_untouched(spark, work_dir):
    source = data_dir("sf0.001")
    entries = [r.asDict() for r in read_table(spark, source, "feature_catalog").collect()]
    extra = {"stops": "raise_error('no')", "mean_charge": "avg(MonthlyCharges)", "nothing": None,
             "two_statements": "SELECT tenure FROM churn_extracts WHERE tenure > 3"}
    entries += [entries[0] | {"id": 900 + i, "name": n, "transformation": t, "source_table": "churn_extracts"}
                for i, (n, t) in enumerate(extra.items())]
    catalog = spark.createDataFrame([tuple(e.values()) for e in entries], FEATURE_CATALOG)
    before = read_table(spark, source, "online_values")
    report = {r.feature_name: r for r in daily.run_day(
        catalog, catalog_sources(spark, source), before, DAY, NOW, work_dir, "run").collect()}

    assert {n for n, r in report.items() if r.status == "failed"} == set(extra)
    assert all(r.rows_stored == r.values_synced == 0 for n, r in report.items() if n in extra)
    good = set(report) - set(extra)
    store = offline_store.read_store(spark, f"{work_dir}/offline", history_schema(catalog.collect()))
    stored = {r.feature_name: r["count"] for r in store.where(F.col("date") == DAY).groupBy("feature_name").count().collect()}
    assert stored == {n: report[n].rows_stored for n in good if report[n].rows_stored}
    online = onl.read_online(spark, f"{work_dir}/online", before)
    held = {r.feature_name: r["count"] for r in online.groupBy("feature_name").count().collect()}
    new = {r.feature_name: r["count"] for r in online.where(F.col("synced_at") == NOW).groupBy("feature_name").count().collect()}
    assert all(held.get(n, 0) == r.online_values_after for n, r in report.items())
    assert new == {n: report[n].values_synced for n in good if report[n].values_synced}
    log = {r.feature_name: r for r in spark.read.schema(MATERIALIZATION_LOG).parquet(f"{work_dir}/materialization_log").collect()}
    assert {n for n, r in log.items() if r.status == "failed"} == set(extra) and set(log) == set(report)
    assert "no" in log["stops"].error_message
    touched = spark.read.parquet(generations.latest_path(spark, f"{work_dir}/catalog")).where(F.col("last_updated") == NOW)
    assert {r.name for r in touched.collect()} == {n for n in good if report[n].status == "synced"}
