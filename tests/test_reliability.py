"""What must hold when tables are folders, runs are repeated or cut off, and inputs are partly bad."""

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import functions as F
from pyspark.sql import types as T
import pytest

from featherlake.functions import times, values
from featherlake.jobs import catalog, offline, online, streaming
from featherlake.jobs.materialize import catalog_sources
from featherlake.plans import materialize, sync
from featherlake.sources import generations, offline_store, tables
from featherlake.sources.schemas import FEATURE_CATALOG, FEATURE_HISTORY, ONLINE_VALUES, history_schema
from featherlake.streaming import history_to_online
from tests.conftest import data_dir

DAY = dt.date(2024, 2, 1)
NOW = dt.datetime(2024, 2, 2, 6)


def history(spark, rows):
    """Rows (entity, feature, value, day, seq), stamped at nine o'clock."""
    full = []
    for entity, feature, value, day, seq in rows:
        row = dict.fromkeys(FEATURE_HISTORY.names)
        stamp = dt.datetime.combine(day, dt.time(9))
        row |= {"entity_id": entity, "feature_name": feature, feature: value, "date": day,
                "timestamp": stamp, "seq": seq}
        full.append(tuple(row.values()))
    return spark.createDataFrame(full, FEATURE_HISTORY)


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job, table", [
    (streaming.stream_history_to_online, "feature_history"),
    (streaming.stream_churn_materialization, "churn_extracts"),
    (streaming.stream_retrieval_counts, "retrieval_log")])
def test_streams_read_a_folder_of_files_like_one_file(spark, work_dir, job, table):
    source, copy = data_dir("sf0.001"), f"{work_dir}/tables"
    os.makedirs(copy)
    shutil.copy(f"{source}/online_values.parquet", copy)
    whole = tables.read_table(spark, source, table)
    whole.repartition(3).write.parquet(f"{copy}/{table}.parquet")
    assert rows(job(spark, copy)) == rows(job(spark, source))


def test_stream_starts_on_a_table_with_generations_and_survives_a_crash(spark, work_dir):
    landing, root, checkpoint = f"{work_dir}/landing", f"{work_dir}/online", f"{work_dir}/checkpoint"
    base = spark.createDataFrame([("K", "tenure_months", "1", NOW)], ONLINE_VALUES)
    generations.write_generation(base, root)  # another writer came first
    history(spark, [("A", "tenure_months", 5, DAY, 1)]).write.parquet(landing)

    def run():
        history_to_online.start(spark, landing, root, checkpoint).awaitTermination()
        return {r.entity_id: r.value for r in history_to_online.online_table(spark, root, base).collect()}

    assert run() == {"K": "1", "A": "5"}
    for name in glob.glob(f"{checkpoint}/commits/*") + glob.glob(f"{checkpoint}/commits/.*crc"):
        os.remove(name)  # cut off between the table's commit and the checkpoint's
    history(spark, [("B", "tenure_months", 6, DAY, 2)]).write.mode("append").parquet(landing)
    assert run() == {"K": "1", "A": "5", "B": "6"}


def test_replay_applies_other_and_late_days(spark, work_dir):
    days = [DAY + dt.timedelta(days=i) for i in range(3)]
    table = history(spark, [("A", "tenure_months", i, day, i) for i, day in enumerate(days)]
                    + [("M", "tenure_months", 7, days[1], 9)])
    none = spark.createDataFrame([], ONLINE_VALUES)
    value = lambda df: {r.entity_id: r.value for r in df.collect()}
    root = f"{work_dir}/online"
    assert value(sync.replay_days(table, none, root, [days[0], days[2]])) == {"A": "2"}
    assert value(sync.replay_days(table, none, root, days)) == {"A": "2", "M": "7"}  # a late day
    count = len(generations.committed(spark, root))
    sync.replay_days(table, none, root, days)
    assert len(generations.committed(spark, root)) == count


def test_one_unreadable_feature_does_not_stop_a_sync(spark, work_dir):
    table = history(spark, [("A", "tenure_months", 5, DAY, 1), ("A", "is_churned", 1, DAY, 2)])
    bad = F.when(F.col("feature_name") == "is_churned", F.raise_error(F.lit("unreadable")).cast("int"))
    result = sync.sync_day(table.withColumn("is_churned", bad), spark.createDataFrame([], ONLINE_VALUES),
                           DAY, NOW, f"{work_dir}/online")
    assert {r.feature_name: (r.status, r.rows_synced) for r in result.status.collect()} == {
        "tenure_months": ("synced", 1), "is_churned": ("failed", 0)}
    assert [r.value for r in result.online.collect()] == ["5"]


def test_whole_catalog_is_readable_after_materialization(spark, work_dir):
    source, root = data_dir("sf0.001"), f"{work_dir}/offline"
    entries = tables.read_table(spark, source, "feature_catalog").collect()
    template = next(r.asDict() for r in entries if r["name"] == "tenure_months")
    bad = {"mean_charge": "SELECT avg(MonthlyCharges) FROM churn_extracts", "twice": "explode(array(1, 2))",
           "stops": "raise_error('no')", "Tenure_Months": "tenure", "date": "tenure"}
    extra = spark.createDataFrame([tuple((template | {"name": n, "transformation": e, "id": 900 + i}).values())
                                   for i, (n, e) in enumerate(bad.items())], FEATURE_CATALOG).collect()
    result = materialize.materialize_catalog_day(spark, entries + extra, catalog_sources(spark, source), DAY,
                                                 NOW, root)
    expected = materialize.materialize_catalog_day(spark, entries, catalog_sources(spark, source), DAY, NOW,
                                                   f"{work_dir}/other")
    rejected = {r.feature_name for r in result.where("status = 'rejected'").collect()}
    assert set(bad) <= rejected
    assert rows(result.where("status = 'ok'")) == rows(expected.where("status = 'ok'"))
    for name in ("tenure_months", "total_charges"):
        assert offline_store.read_feature(spark, root, name).count() == result.where(
            F.col("feature_name") == name).count()
    everything = offline_store.read_store(spark, root, history_schema(entries))
    done = sync.sync_day(everything, spark.createDataFrame([], ONLINE_VALUES), DAY, NOW, f"{work_dir}/online")
    assert {r.status for r in done.status.collect()} == {"synced"}


def test_small_day_is_one_file_at_many_shuffle_partitions(spark, work_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "400")
    try:
        offline_store.write_days(history(spark, [(f"E{i}", "tenure_months", i, DAY, i) for i in range(200)]), work_dir)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(glob.glob(f"{work_dir}/*/*/*.parquet")) == 1


def test_publishing_again_leaves_one_pair_per_key(spark, work_dir):
    first = online.publish_kv(spark, data_dir("sf0.001"), work_dir, batch_size=100)
    pairs = rows(first)
    assert rows(online.publish_kv(spark, data_dir("sf0.001"), work_dir, batch_size=77)) == pairs


def test_retrieval_log_returns_this_run_only(spark, work_dir):
    log = f"{work_dir}/log"
    first = catalog.log_retrievals(spark, data_dir("sf0.001"), log_path=log).count()
    assert catalog.log_retrievals(spark, data_dir("sf0.001"), log_path=log).count() == first
    assert spark.read.parquet(log).count() == 2 * first
    assert "request_id" not in spark.read.parquet(log).columns


def test_malformed_numbers_and_times_are_null(spark):
    df = spark.createDataFrame([("12\n", "2024-01-05T03:04:05\n", "12d", 12345678.9)],
                               "a string, t string, d string, x double")
    got = df.select(values.decimal_text_to_float("a"), values.text_to_int_truncated("a"), times.parse_iso("t"),
                    values.parse_declared("d", "float", "double"), values.as_text("x", T.DoubleType())).first()
    assert tuple(got) == (None, None, None, None, "12345678.9")


def test_csv_columns_are_matched_by_header(spark, work_dir):
    with open(f"{work_dir}/extract.csv", "w") as out:
        out.write('age,account_id,extra\n41,"A,1",x\nold,B,y\n')
    schema = T.StructType([T.StructField("account_id", T.StringType()), T.StructField("age", T.IntegerType()),
                           T.StructField("plan", T.StringType())])
    got = tables.read_csv_extract(spark, f"{work_dir}/extract.csv", schema)
    assert rows(got) == rows(spark.createDataFrame([("A,1", 41, None), ("B", None, None)], schema))
    # invented file contents: other column order, Windows line ends, a line cut off
    files = spark.createDataFrame([("f1", 'age,account_id\r\n41,"A,1"\r\n7'), ("f2", "account_id,plan,age\nB, ,1d\n")],
                                  "file_name string, content string")
    assert rows(tables.parse_csv_files(files, schema)) == rows(spark.createDataFrame(
        [("f1", "A,1", 41, None), ("f1", None, 7, None), ("f2", "B", None, " ")],
        "file_name string, account_id string, age int, plan string"))


def test_csv_files_may_have_any_number_of_columns(spark):
    names = [f"c{i}" for i in range(90)]
    files = spark.createDataFrame([("wide", ",".join(names) + "\n" + ",".join(map(str, range(90)))), ("narrow", "c3,c80\n1,2\n")],
                                  "file_name string, content string")
    schema = T.StructType([T.StructField(n, T.IntegerType()) for n in ("c80", "c3")])
    assert {tuple(r) for r in tables.parse_csv_files(files, schema).collect()} == {("wide", 80, 3), ("narrow", 2, 1)}


def test_numbers_as_text_have_no_exponent(spark):
    given = {0.0005: "0.0005", 1e16: "10000000000000000.0", -1.25e7: "-12500000.0", 1.5e-9: "0.0000000015",
             12345678.9: "12345678.9", 1e7: "10000000.0", 75.3: "75.3", 0.0: "0.0"}
    df = spark.createDataFrame([(x,) for x in given], "x double")
    assert {r.x: r.t for r in df.select("x", values.as_text("x", T.DoubleType()).alias("t")).collect()} == given


def test_delivered_files_keep_every_line(spark):
    got = offline.scan_csv_extract(spark, data_dir("sf0.001"))
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/churn_files.parquet").select(
        F.explode(F.split("content", "\r?\n")).alias("line")).where("line <> ''").count()
    files = spark.read.parquet(f"{data_dir('sf0.001')}/churn_files.parquet").count()
    assert got.count() == lines - files
    assert got.where("customerID IS NULL").count() < got.count() / 10
