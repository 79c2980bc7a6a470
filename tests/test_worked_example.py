"""The worked edge cases: midnight cutoffs, NULL values hiding older ones, seq breaking ties,
TTL boundaries, entity ids containing ':', and successive syncs rolling values back."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from featherlake.functions import times
from featherlake.operators import history as hist
from featherlake.plans import retrieval, sync
from featherlake.sources.schemas import FEATURE_HISTORY, ONLINE_VALUES

# A made-up history of monthly_charges: (seq, entity, value, stamp)
ROWS = [
    (1, "A", 10.0, "2024-01-01 09:00:00"),
    (2, "A", 20.0, "2024-01-02 00:00:00"),
    (3, "A", 30.0, "2024-01-03 09:00:00"),
    (4, "B", 40.0, "2024-01-01 09:00:00"),
    (5, "B", None, "2024-01-02 09:00:00"),
    (6, "C", 60.0, "2024-01-02 09:00:00"),
    (7, "C", 50.0, "2024-01-02 09:00:00"),
    (8, "D:1", 70.0, "2024-01-03 00:00:00"),
]


@pytest.fixture(scope="module")
def history(spark):
    data = []
    for seq, entity, value, stamp in ROWS:
        ts = dt.datetime.fromisoformat(stamp)
        row = {f.name: None for f in FEATURE_HISTORY.fields}
        row.update(entity_id=entity, feature_name="monthly_charges", monthly_charges=value,
                   timestamp=ts, date=ts.date(), seq=seq)
        data.append(tuple(row[f.name] for f in FEATURE_HISTORY.fields))
    return spark.createDataFrame(data, FEATURE_HISTORY)


AS_OF = [  # entity, day, ttl days, expected (None = absent), NULL hit marked "NULL"
    ("A", "2024-01-01", None, None),
    ("A", "2024-01-02", None, 20.0),
    ("A", "2024-01-03", None, 20.0),
    ("A", "2024-03-01", None, 30.0),
    ("B", "2024-01-02", None, 40.0),
    ("B", "2024-01-03", None, "NULL"),
    ("C", "2024-01-03", None, 50.0),
    ("D:1", "2024-02-02", 30, 70.0),
    ("D:1", "2024-02-03", 30, None),
    ("Z", "2024-01-03", None, None),
]


@pytest.mark.parametrize("entity,day,expected",
                         [(e, d, x) for e, d, ttl, x in AS_OF if ttl is None])
def test_lookup_as_of(spark, history, entity, day, expected):
    requests = spark.createDataFrame([(entity,)], "entity_id string")
    rows = retrieval.lookup_as_of(history, requests, "monthly_charges", day).collect()
    if expected is None:
        assert rows == []
    else:
        assert len(rows) == 1
        assert rows[0]["value"] == (None if expected == "NULL" else str(expected))


def test_point_in_time_join_with_ttl(spark, history):
    requests = spark.createDataFrame(
        [(i, e, dt.datetime.fromisoformat(d)) for i, (e, d, _, _) in enumerate(AS_OF)],
        "request_id long, entity_id string, as_of timestamp_ntz")
    ttl = spark.createDataFrame([("monthly_charges", 30)], "feature_name string, ttl_days int")
    with_ttl = {r["request_id"]: r["monthly_charges"] for r in retrieval.point_in_time(
        requests, history, ["monthly_charges"], "as_of", ["request_id"], ttl=ttl).collect()}
    no_ttl = {r["request_id"]: r["monthly_charges"] for r in retrieval.point_in_time(
        requests, history, ["monthly_charges"], "as_of", ["request_id"]).collect()}
    for i, (entity, day, ttl_days, expected) in enumerate(AS_OF):
        want = None if expected in (None, "NULL") else expected
        if ttl_days is None:
            assert no_ttl[i] == want, (entity, day)
        else:
            assert with_ttl[i] == want, (entity, day)
    # a 30-day TTL expires A's 2024-01-03 value by 2024-03-01
    assert with_ttl[3] is None and no_ttl[3] == 30.0


def test_point_in_time_join_keeps_repeated_requests(spark, history):
    stamp = dt.datetime(2024, 1, 3)
    requests = spark.createDataFrame([(1, "A", stamp), (2, "A", stamp), (3, "A", None)],
                                     "request_id long, entity_id string, as_of timestamp_ntz")
    out = {r["request_id"]: r["monthly_charges"] for r in retrieval.point_in_time(
        requests, history, ["monthly_charges"], "as_of", ["request_id"]).collect()}
    assert out == {1: 20.0, 2: 20.0, 3: None}


def test_successive_syncs(spark, history, work_dir):
    online = spark.createDataFrame([], ONLINE_VALUES)
    root = f"{work_dir}/online"
    t = {i: dt.datetime(2024, 2, 1, i) for i in range(1, 5)}

    def state(frame):
        return {(r["entity_id"]): (r["value"], r["synced_at"]) for r in frame.collect()}

    r1 = sync.sync_day(history, online, "2024-01-01", t[1], root)
    assert state(r1.online) == {"A": ("10.0", t[1]), "B": ("40.0", t[1])}
    r2 = sync.sync_day(history, r1.online, "2024-01-02", t[2], root)
    assert state(r2.online) == {"A": ("20.0", t[2]), "B": ("40.0", t[1]), "C": ("50.0", t[2])}
    r3 = sync.sync_day(history, r2.online, "2024-01-01", t[3], root)
    assert state(r3.online) == {"A": ("10.0", t[3]), "B": ("40.0", t[3]), "C": ("50.0", t[2])}
    r4 = sync.sync_day(history, r3.online, "2024-01-09", t[4], root)
    assert r4.generation is None
    assert state(r4.online) == state(r3.online)
    status = {r["feature_name"]: r["status"] for r in r4.status.collect()}
    assert status == {"monthly_charges": "missing"}


def test_offline_freshness_counts_from_midnight_of_newest_day(spark, history):
    last = history.groupBy("feature_name").agg(F.max("date").alias("d"))
    age = last.select(times.seconds_between(times.ts_literal("2024-01-04 12:00:00"),
                                            times.midnight("d")).alias("s")).first()["s"]
    assert age == 129600.0


def test_newest_prefers_larger_value_on_full_tie(spark):
    rows = [("E", "monthly_charges", 1.0, dt.datetime(2024, 1, 1), 5),
            ("E", "monthly_charges", 2.0, dt.datetime(2024, 1, 1), 5),
            ("E", "monthly_charges", None, dt.datetime(2024, 1, 1), 5)]
    df = spark.createDataFrame(rows, "entity_id string, feature_name string, monthly_charges double, "
                                     "timestamp timestamp_ntz, seq long")
    best = hist.newest(df, payload={"v": F.col("monthly_charges")}).first()
    assert best["v"] == 2.0


def test_replay_resumes_after_last_committed_day(spark, history, work_dir):
    online = spark.createDataFrame([("K", "monthly_charges", "1.0", dt.datetime(2023, 1, 1))],
                                   ONLINE_VALUES)
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]

    def state(frame):
        return sorted((r.entity_id, r.value, r.synced_at) for r in frame.collect())

    whole = state(sync.replay_days(history, online, f"{work_dir}/a", days))
    sync.replay_days(history, online, f"{work_dir}/b", days[:2])      # stopped after two days
    resumed = sync.replay_days(history, online, f"{work_dir}/b", days)  # picks up day three
    assert state(resumed) == whole
    assert whole == [("A", "30.0", dt.datetime(2024, 1, 3, 23)), ("B", "40.0", dt.datetime(2024, 1, 1, 23)),
                     ("C", "50.0", dt.datetime(2024, 1, 2, 23)), ("D:1", "70.0", dt.datetime(2024, 1, 3, 23)),
                     ("K", "1.0", dt.datetime(2023, 1, 1))]
    from featherlake.sources import generations
    assert [n for n, _ in generations.committed(spark, f"{work_dir}/b")] == [1, 2, 3]
    assert state(sync.replay_days(history, online, f"{work_dir}/b", days)) == whole  # nothing left
    assert state(sync.replay_days(history, online, f"{work_dir}/c", [])) == state(online)
