"""Everyday use of the store: read a feature as of now, read and write online values as
text, record a run, and log retrievals."""

import datetime as dt

from pyspark.sql import functions as F

from featherlake.jobs import catalog as catalog_jobs
from featherlake.operators import audit, online as onl
from featherlake.plans import retrieval, sync
from featherlake.sources.schemas import FEATURE_HISTORY, ONLINE_VALUES
from featherlake.sources.tables import read_table

from conftest import data_dir

NOW = dt.datetime(2024, 4, 1)


def test_offline_read_as_of_now_is_numeric(spark):
    folder = data_dir("sf0.01")
    history = read_table(spark, folder, "feature_history")
    entity = (history.where("feature_name = 'tenure_months' AND tenure_months IS NOT NULL "
                            "AND entity_id IS NOT NULL AND timestamp IS NOT NULL")
              .select("entity_id").first()[0])
    requests = spark.createDataFrame([(entity,)], "entity_id string")
    for feature in ("tenure_months", "monthly_charges"):
        rows = retrieval.lookup_as_of(history, requests, feature, NOW).collect()
        if feature == "tenure_months":
            assert len(rows) == 1
        for r in rows:
            assert r.value is None or float(r.value) == float(r.value)


def test_online_value_reads_back_as_stored_text(spark):
    online = spark.createDataFrame([("7590-VHVEG", "monthly_charges", "75.3", NOW)], ONLINE_VALUES)
    requests = spark.createDataFrame(
        [(1, "7590-VHVEG", ["monthly_charges", "tenure_months"], "online", None)],
        "request_id long, entity_id string, feature_names array<string>, source string, as_of timestamp_ntz")
    rows = onl.lookup(requests, online).collect()
    assert [(r.feature_name, r.value) for r in rows] == [("monthly_charges", "75.3")]


def test_integer_value_is_stored_as_plain_text(spark, work_dir):
    row = {f.name: None for f in FEATURE_HISTORY.fields}
    row.update(entity_id="0001-XYZ", feature_name="tenure_months", tenure_months=30,
               timestamp=dt.datetime(2024, 2, 1, 6), date=dt.date(2024, 2, 1), seq=1)
    history = spark.createDataFrame([tuple(row[f.name] for f in FEATURE_HISTORY.fields)], FEATURE_HISTORY)
    result = sync.sync_day(history, spark.createDataFrame([], ONLINE_VALUES), "2024-02-01", NOW,
                           f"{work_dir}/online")
    stored = {(r.entity_id, r.feature_name): r.value for r in result.online.collect()}
    assert stored == {("0001-XYZ", "tenure_months"): "30"}


def test_recording_a_run_updates_the_catalog_and_logs(spark, work_dir):
    out = catalog_jobs.record_materialization_run(spark, data_dir("sf0.01"), names=["tenure_months"],
                                                  run_id="test_run", root=work_dir)
    touched = out.where(F.col("name") == "tenure_months").collect()
    assert len(touched) == 1 and touched[0].last_updated == dt.datetime(2024, 2, 2, 6)
    log = spark.read.parquet(f"{work_dir}/materialization_log").collect()
    assert [(r.feature_name, r.run_id, r.status) for r in log] == [("tenure_months", "test_run", "success")]


def test_logging_an_online_retrieval_records_freshness(spark):
    online = spark.createDataFrame([("0001-XYZ", "monthly_charges", "75.3", NOW - dt.timedelta(seconds=90))],
                                   ONLINE_VALUES)
    requests = spark.createDataFrame(
        [(7, "0001-XYZ", ["monthly_charges", "monthly_charges", "unknown"], "online", None)],
        "request_id long, entity_id string, feature_names array<string>, source string, as_of timestamp_ntz")
    rows = sorted((r.feature_name or "", r.freshness_seconds or -1.0)
                  for r in audit.retrieval_rows(requests, online, NOW).collect())
    assert rows == [("monthly_charges", 90.0), ("monthly_charges", 90.0), ("unknown", -1.0)]
