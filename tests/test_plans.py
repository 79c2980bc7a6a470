"""Physical plans: filters reach the Parquet scan, as-of joins never pair rows in a nested
loop or run Python, newest-row selection pre-aggregates before its shuffle, and the offline
store prunes feature and day folders."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from featherlake.jobs import offline, online
from featherlake.operators.history import newest_values
from featherlake.session import settings
from featherlake.sources import offline_store
from featherlake.sources.schemas import FEATURE_HISTORY

from conftest import data_dir


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_lookup_pushes_feature_and_cutoff_into_the_scan(spark):
    text = plan(offline.lookup_as_of(spark, data_dir("sf0.01")))
    assert "EqualTo(feature_name,monthly_charges)" in text
    assert "LessThanOrEqual(timestamp," in text
    assert "partial_max" in text  # pre-aggregated before the shuffle


def test_snapshot_reads_only_needed_columns(spark):
    text = plan(offline.snapshot_as_of(spark, data_dir("sf0.01")))
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "customer_gender" not in read_schema and "income_k" not in read_schema


def test_offline_store_prunes_feature_and_day_folders(spark, work_dir):
    row = {f.name: None for f in FEATURE_HISTORY.fields}
    row.update(entity_id="A", feature_name="monthly_charges", monthly_charges=1.0,
               timestamp=dt.datetime(2024, 1, 1, 9), date=dt.date(2024, 1, 1), seq=1)
    df = spark.createDataFrame([tuple(row[f.name] for f in FEATURE_HISTORY.fields)], FEATURE_HISTORY)
    offline_store.write_days(df, work_dir)
    text = plan(offline_store.read_feature_day(spark, work_dir, "monthly_charges", "2024-01-01"))
    assert "PartitionFilters: [isnotnull(feature_name" in text
    assert "(date" in text.split("PartitionFilters:")[1].splitlines()[0]


def test_history_of_an_entity_set_is_not_sorted(spark):
    text = plan(offline.filter_entities(spark, data_dir("sf0.001")), "simple")
    assert "ShuffledHashJoin [entity_id" in text and "Sort " not in text


def test_validity_intervals_are_dealt_out_before_the_first_sort(spark):
    text = plan(offline.feature_validity_intervals(spark, data_dir("sf0.001")), "simple")
    scan = text.splitlines()[::-1]
    assert next(x for x in scan if "Exchange" in x or "Sort " in x).count("Exchange") == 1


def test_newest_values_are_sorted_in_one_column_for_each_type(spark):
    for job in (offline.latest_row, online.online_offline_consistency):
        text = plan(job(spark, data_dir("sf0.001")), "formatted")
        sort = text[:text.index("partial_max")].rsplit(") Sort", 1)[1]
        inputs = next(x for x in sort.splitlines() if x.startswith("Input"))
        assert "[8]" in inputs  # entity, feature, timestamp, seq; int, text, double and float values


def test_history_is_dealt_out_before_newest_values_are_sorted(spark):
    """So a task's sort does not grow with the rows of a file, nor with those of a busy key."""
    for job in (offline.latest_row, online.online_offline_consistency):
        below = plan(job(spark, data_dir("sf0.001")), "simple").split("partial_max")[1]
        assert "REBALANCE_PARTITIONS_BY_COL" in below[:below.index("Scan")]


def test_a_busy_key_cut_into_parts_has_one_newest_value(spark):
    rows = spark.range(0, 200_000, 1, 8).select(
        F.lit("A").alias("entity_id"), F.lit("tenure_months").alias("feature_name"),
        F.timestamp_seconds("id").alias("timestamp"), F.col("id").alias("seq"), F.col("id").cast("int").alias("tenure_months"))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        assert [(r.value, r.seq) for r in newest_values(rows).collect()] == [("199999", 199999)]
