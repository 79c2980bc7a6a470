"""Materialization runs record themselves (catalog, log) and fail loudly; registration keeps
names unique and ids above every existing one."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from featherlake.jobs import catalog as catalog_jobs
from featherlake.jobs import materialize as materialize_jobs
from featherlake.plans import materialize as mat
from featherlake.sources import generations, offline_store
from featherlake.sources.schemas import CHURN_EXTRACTS, FEATURE_CATALOG
from featherlake.sources.tables import read_table

from conftest import data_dir


def test_churn_run_updates_catalog_and_log(spark, work_dir):
    folder = data_dir("sf0.01")
    rows = materialize_jobs.materialize_churn_features(spark, folder, root=work_dir, run_id="r1")
    assert rows.count() > 0
    catalog = spark.read.schema(FEATURE_CATALOG).parquet(generations.latest_path(spark, f"{work_dir}/catalog"))
    updated = {r.name for r in catalog.where(F.col("last_updated") == dt.datetime(2024, 2, 2, 6)).collect()}
    assert updated == {"tenure_months", "has_fiber_optic", "monthly_charges"}
    log = spark.read.parquet(f"{work_dir}/materialization_log").collect()
    assert sorted(r.feature_name for r in log) == ["has_fiber_optic", "monthly_charges", "tenure_months"]
    assert {r.status for r in log} == {"success"} and {r.run_id for r in log} == {"r1"}
    assert all(r.duration_seconds > 0 for r in log)


def test_day_without_extract_rows_empties_the_day(spark, work_dir):
    folder = data_dir("sf0.01")
    materialize_jobs.materialize_churn_features(spark, folder, day="2024-02-01", root=work_dir)
    extracts = read_table(spark, folder, "churn_extracts").where("extract_date <> DATE'2024-02-01'")
    rows = mat.materialize_churn_day(spark, extracts, "2024-02-01", "2024-02-03 06:00:00",
                                     f"{work_dir}/offline")
    assert rows.count() == 0
    assert offline_store.read_store(spark, f"{work_dir}/offline").count() == 0


def test_failed_run_logs_each_feature_and_raises(spark, work_dir):
    extracts = spark.createDataFrame(
        [tuple([None] * len(CHURN_EXTRACTS.fields))], CHURN_EXTRACTS).select(
        *[F.col(c) for c in CHURN_EXTRACTS.fieldNames() if c not in ("customerID", "tenure", "extract_date")],
        F.lit("0001-XYZ").alias("customerID"), F.lit(dt.date(2024, 2, 1)).alias("extract_date"),
        F.raise_error(F.lit("made-up failure for the test")).cast("int").alias("tenure"))
    targets = mat.RunTargets(log_path=f"{work_dir}/log", run_id="bad")
    with pytest.raises(Exception):
        mat.materialize_churn_day(spark, extracts, "2024-02-01", "2024-02-02 06:00:00",
                                  f"{work_dir}/offline", targets)
    log = spark.read.parquet(f"{work_dir}/log").collect()
    assert sorted(r.feature_name for r in log) == ["has_fiber_optic", "monthly_charges", "tenure_months"]
    assert {r.status for r in log} == {"failed"}
    assert all("made-up failure" in r.error_message for r in log)


def test_catalog_materialization_rejects_bad_transformations(spark, work_dir):
    folder = data_dir("sf0.01")
    rows = read_table(spark, folder, "feature_catalog").collect()
    template = rows[0].asDict()
    bad = [dict(template, name="broken", transformation="DROP TABLE churn_extracts"),
           dict(template, name="typo", transformation="no_such_column + 1"),
           dict(template, name="elsewhere", source_table="unknown_table")]
    sources = materialize_jobs.catalog_sources(spark, folder)
    out = mat.materialize_catalog_day(spark, rows[:2] + bad, sources, "2024-02-01",
                                      "2024-02-02 06:00:00", f"{work_dir}/offline",
                                      log_path=f"{work_dir}/log", run_id="cat")
    rejected = {r.feature_name for r in out.where("status = 'rejected'").collect()}
    assert rejected == {"broken", "typo", "elsewhere"}
    log = {(r.feature_name, r.status) for r in spark.read.parquet(f"{work_dir}/log").collect()}
    assert log == {("broken", "failed"), ("typo", "failed"), ("elsewhere", "failed"),
                   (rows[0]["name"], "success"), (rows[1]["name"], "success")}
    ok = {r.feature_name for r in out.where("status = 'ok'").select("feature_name").distinct().collect()}
    assert ok == {rows[0]["name"], rows[1]["name"]}


def test_registration_ids_are_new_distinct_and_names_unique(spark, work_dir):
    folder = data_dir("sf0.01")
    outcomes = catalog_jobs.register_feature_definitions(spark, folder, catalog_root=work_dir).collect()
    catalog = read_table(spark, folder, "feature_catalog")
    top = catalog.agg(F.max("id")).first()[0]
    accepted = [r for r in outcomes if r.outcome == "accepted"]
    assert accepted and all(r.feature_id > top for r in accepted)
    assert len({r.feature_id for r in accepted}) == len(accepted)
    assert len({r.name for r in accepted}) == len(accepted)
    new_catalog = spark.read.schema(FEATURE_CATALOG).parquet(generations.latest_path(spark, work_dir))
    names = [r.name for r in new_catalog.collect()]
    assert len(names) == len(set(names)) == catalog.count() + len(accepted)


def test_group_registration_never_changes_existing_groups(spark, work_dir):
    folder = data_dir("odd")
    outcomes = catalog_jobs.register_feature_groups(spark, folder, groups_root=work_dir).collect()
    groups = {r.name: r for r in read_table(spark, folder, "feature_groups").collect()}
    for r in outcomes:
        if r.outcome == "exists":
            assert (r.id, r.owner, r.created_at) == (groups[r.group_name].id, groups[r.group_name].owner,
                                                      groups[r.group_name].created_at)
        elif r.outcome == "created":
            assert r.id > max(g.id for g in groups.values())
        else:
            assert r.group_name is None and r.id is None
    table = generations.read_latest(spark, work_dir, read_table(spark, folder, "feature_groups").schema)
    assert table.count() == len(groups) + sum(r.outcome == "created" for r in outcomes)


def test_assign_ids_is_dense_across_partitions(spark):
    from featherlake.operators.ids import assign_ids
    df = spark.range(0, 1000).repartition(7).withColumnRenamed("id", "k")
    got = sorted((r.k, r.id) for r in assign_ids(df, ["k"], 101).collect())
    assert got == [(k, 101 + k) for k in range(1000)]


def test_csv_extract_reads_with_declared_schema_and_materializes(spark, work_dir):
    from featherlake.sources.tables import read_csv_extract
    # made-up extract rows; the second has a blank TotalCharges, the third a junk one
    header = ",".join(CHURN_EXTRACTS.fieldNames())
    lines = [
        "7590-VHVEG,Female,0,Yes,No,1,No,No phone service,DSL,Month-to-month,Yes,Electronic check,29.85,29.85,No,2024-02-01,2024-02-01 05:00:00",
        "5575-GNVDE,Male,0,No,No,0,Yes,No,Fiber optic,One year,No,Mailed check,56.95, ,No,2024-02-01,2024-02-01 05:00:00",
        "3668-QPYBK,Male,0,No,No,2,Yes,No,Fiber optic ,Month-to-month,Yes,Mailed check,53.85,N/A,Yes,2024-02-01,2024-02-03 05:00:00",
    ]
    path = f"{work_dir}/extract.csv"
    with open(path, "w") as out:
        out.write("\n".join([header, *lines]) + "\n")
    extracts = read_csv_extract(spark, path, CHURN_EXTRACTS)
    assert extracts.schema == CHURN_EXTRACTS
    assert [r.TotalCharges for r in extracts.orderBy("customerID").collect()] == ["N/A", " ", "29.85"]
    rows = mat.materialize_churn_day(spark, extracts, "2024-02-01", "2024-02-02 06:00:00",
                                     f"{work_dir}/offline").collect()
    fiber = {r.entity_id: r.has_fiber_optic for r in rows if r.feature_name == "has_fiber_optic"}
    assert fiber == {"7590-VHVEG": 0, "5575-GNVDE": 1, "3668-QPYBK": 0}
    assert {r.entity_id: r.tenure_months for r in rows if r.feature_name == "tenure_months"} == {
        "7590-VHVEG": 1, "5575-GNVDE": 0, "3668-QPYBK": 2}


def test_scan_counts_malformed_charge_text_while_reading(spark):
    from pyspark.sql import Observation
    from featherlake.jobs import offline
    import duckdb
    folder = data_dir("odd")
    seen = Observation("malformed")
    offline.scan_churn_extract(spark, folder, seen).write.format("noop").mode("overwrite").save()
    expected = duckdb.sql(
        f"SELECT count(*) FROM read_parquet('{folder}/churn_extracts.parquet') "
        r"WHERE trim(TotalCharges, ' ') <> '' AND NOT regexp_full_match(trim(TotalCharges, ' '), '[+-]?[0-9]+(\.[0-9]+)?')"
    ).fetchall()[0][0]
    assert expected > 0
    assert seen.get["malformed_total_charges"] == expected
