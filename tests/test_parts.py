"""Jobs whose keys are cut into parts: the answers do not depend on where the cuts fall."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from featherlake.jobs import catalog, offline
from featherlake.operators.drift import drift_report
from featherlake.operators.intervals import validity_intervals
from featherlake.sources.tables import read_table

from compare import spark_rows
from conftest import data_dir


@pytest.fixture
def many_parts(spark):
    keep = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "7"}
    before = {k: spark.conf.get(k) for k in keep}
    for k, v in keep.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("job", [offline.feature_validity_intervals,
                                 offline.feature_drift_report,
                                 
                                 catalog.outage_impact_report])
def test_cut_keys_give_the_same_rows(spark, many_parts, job):
    folder = data_dir("odd")
    whole = spark_rows(job(spark, folder))
    for hot_rows in (0, 25):
        assert spark_rows(job(spark, folder, hot_rows=hot_rows)) == whole


def test_intervals_agree_with_the_newest_row_at_any_time(spark, many_parts):
    history = read_table(spark, data_dir("odd"), "feature_history")
    found = {}
    for r in validity_intervals(history, hot_rows=50).collect():
        found.setdefault((r.entity_id, r.feature_name), []).append(r)
    pick = random.Random(5)
    for _ in range(4):
        t = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=pick.randrange(90 * 86400))
        for feature in ("monthly_charges", "customer_gender"):
            requests = history.select("entity_id")
            newest = {r.entity_id: r.value for r in offline.retrieval.lookup_as_of(history, requests, feature, t).collect()}
            held = {e: r.value for (e, f), rows in found.items() if f == feature for r in rows
                    if r.valid_from <= t and (r.valid_to is None or t < r.valid_to)}
            assert held == newest


def test_drift_is_the_same_with_the_periods_swapped(spark):
    history = read_table(spark, data_dir("sf0.001"), "feature_history")
    january, march = ("2024-01-01", "2024-01-31"), ("2024-03-01", "2024-03-31")
    there = {r.feature_name: r for r in drift_report(history, january, march).collect()}
    back = {r.feature_name: r for r in drift_report(history, march, january).collect()}
    assert there.keys() == back.keys() and there
    for name, r in there.items():
        assert r.drift == pytest.approx(back[name].drift) and 0 <= r.drift <= 1
        assert (r.baseline_rows, r.current_rows) == (back[name].current_rows, back[name].baseline_rows)
    same = drift_report(history.where(F.col("feature_name") == "tenure_months"), march, march).first()
    assert same.drift == 0
