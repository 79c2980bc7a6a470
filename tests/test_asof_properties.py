"""The as-of join against a brute-force answer on random small histories: ties on time,
ties on seq, NULL values, unstamped rows, requests exactly at a row's time, duplicated
requests, and busy entities cut into parts."""

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st

from featherlake.operators.asof import asof_features, asof_join
from featherlake.operators.history import own_value_text
from featherlake.operators.parts import hot_keys, in_parts
from featherlake.plans.retrieval import offline_vectors

BASE = dt.datetime(2024, 1, 1)
ENTITIES = ["A", "B", "C:1"]
stamps = st.one_of(st.none(), st.integers(0, 72 * 60).map(lambda m: BASE + dt.timedelta(minutes=m)))
history_rows = st.lists(
    st.tuples(st.sampled_from(ENTITIES), st.sampled_from(["f", "g"]), st.one_of(st.none(), st.integers(0, 5)),
              stamps, st.integers(0, 6)),
    max_size=40)
request_rows = st.lists(
    st.tuples(st.sampled_from(ENTITIES + ["Z"]), st.sampled_from(["f", "g", "h"]),
              st.integers(0, 80 * 60).map(lambda m: BASE + dt.timedelta(minutes=m))),
    min_size=1, max_size=25)


def brute_force(history, requests):
    out = {}
    for i, (entity, feature, cutoff) in enumerate(requests):
        rows = [r for r in history if r[0] == entity and r[1] == feature
                and r[3] is not None and r[3] <= cutoff]
        if not rows:
            out[i] = None
            continue
        # newest: latest stamp, then larger seq, then larger value with NULL lowest
        best = max(rows, key=lambda r: (r[3], r[4], r[2] is not None, r[2] if r[2] is not None else 0))
        out[i] = (best[3], best[4], None if best[2] is None else str(best[2]))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history=history_rows, requests=request_rows, hot_rows=st.sampled_from([1_000_000, 3, 0]))
def test_asof_join_matches_brute_force(spark, history, requests, hot_rows):
    h = spark.createDataFrame(
        [(e, f, v if f == "f" else None, v if f == "g" else None, t, s) for e, f, v, t, s in history],
        "entity_id string, feature_name string, f int, g int, timestamp timestamp_ntz, seq long")
    r = spark.createDataFrame([(i, e, f, t) for i, (e, f, t) in enumerate(requests)],
                              "rid int, entity_id string, feature_name string, cutoff timestamp_ntz")
    out = asof_join(r, h, "cutoff", {"value": own_value_text(h)}, hot_rows=hot_rows)
    got = {row.rid: (None if row.match is None else
                     (row.match.timestamp, row.match.seq, row.match.value))
           for row in out.select("rid", "match").collect()}
    assert out.count() == len(requests)
    assert got == brute_force(history, requests)


def test_skipping_hot_entity_search_gives_the_same_answer(spark):
    h = spark.createDataFrame(
        [("A", "f", 1, None, BASE, 1), ("A", "f", 2, None, BASE + dt.timedelta(hours=2), 2)],
        "entity_id string, feature_name string, f int, g int, timestamp timestamp_ntz, seq long")
    r = spark.createDataFrame([(0, "A", "f", BASE + dt.timedelta(hours=1))],
                              "rid int, entity_id string, feature_name string, cutoff timestamp_ntz")
    for hot_rows in (None, 0, 1_000_000):
        row = asof_join(r, h, "cutoff", {"value": own_value_text(h)}, hot_rows=hot_rows).first()
        assert row.match.value == "1"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history=history_rows, requests=request_rows, hot_rows=st.sampled_from([None, 3, 0]))
def test_several_features_at_once_match_brute_force(spark, history, requests, hot_rows):
    h = spark.createDataFrame(
        [(e, f, v if f == "f" else None, v if f == "g" else None, t, s) for e, f, v, t, s in history],
        "entity_id string, feature_name string, f int, g int, timestamp timestamp_ntz, seq long")
    r = spark.createDataFrame([(i, e, t) for i, (e, _, t) in enumerate(requests)],
                              "rid int, entity_id string, cutoff timestamp_ntz")
    rows = asof_features(r, h, "cutoff", {"value": own_value_text(h)}, ["f", "g"], hot_rows).collect()
    assert len(rows) == len(requests)
    for feature in ("f", "g"):
        got = {row.rid: row[feature] and tuple(row[feature]) for row in rows}
        assert got == brute_force(history, [(e, feature, t) for e, _, t in requests])


def test_a_busy_entity_is_cut_even_within_one_instant(spark):
    """One entity writes nearly everything, much of it at a single time: no task gets more than a
    small share, and every request still sees the newest row."""
    h = spark.range(0, 40_000, 1, 8).selectExpr(
        "if(id % 20 = 0, string(id), 'busy') AS entity_id", "'f' AS feature_name", "int(id) AS f",
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, if(id % 2 = 0, 500, id % 1000)) AS timestamp",
        "id AS seq")
    r = spark.range(0, 4000, 1, 8).selectExpr(
        "id AS rid", "if(id % 10 = 0, NULL, 'busy') AS entity_id",
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, id % 1100 - 50) AS cutoff")
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "16")
        keys = hot_keys(h, ["entity_id"], 10_000)
        sizes = in_parts(h, ["entity_id"], ["timestamp", "seq"], keys).where("_part > 0").groupBy("_part").count().collect()
        got = {x.rid: x.f and x.f.seq for x in asof_features(r, h, "cutoff", {}, ["f"], hot_rows=10_000).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(sizes) == 16 and max(x["count"] for x in sizes) < 2 * 38_000 / 16
    newest = {}
    for i in range(40_000):
        if i % 20:
            second = 500 if i % 2 == 0 else i % 1000
            newest[second] = max(newest.get(second, 0), i)
    assert got == {i: None if i % 10 == 0 else next(
        (newest[s] for s in range(i % 1100 - 50, -1, -1) if s in newest), None) for i in range(4000)}


def test_requests_of_one_entity_at_one_cutoff_spread_over_tasks(spark):
    """A busy entity asked for thousands of times without a time of its own is looked up once,
    and its requests are split between several tasks."""
    h = spark.createDataFrame(
        [(e, "f", i, BASE, 1) for i, e in enumerate(["busy", *map(str, range(50))])],
        "entity_id string, feature_name string, f int, timestamp timestamp_ntz, seq long")
    r = spark.range(0, 40_000, 1, 16).selectExpr(
        "id AS request_id", "if(id % 4 > 0, 'busy', string(id % 50)) AS entity_id", "'batch' AS source",
        "CAST(NULL AS TIMESTAMP_NTZ) AS as_of", "array('f', 'unknown') AS feature_names")
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        out = offline_vectors(r, h, BASE)
        rows = out.collect()
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(rows) == 40_000
    assert all(row.features == {"f": "0"} for row in rows if row.entity_id == "busy")
    assert "skew=true" in plan
