"""Online updates write what changes, and readers still see one whole table."""

import datetime as dt
import os
import random

from featherlake.operators import online as onl
from featherlake.plans import sync
from featherlake.sources import change_sets, fs, generations
from featherlake.sources.schemas import ONLINE_VALUES

T = dt.datetime(2024, 1, 1)


def values(spark, pairs):
    return spark.createDataFrame([(e, "f", v, T) for e, v in pairs], ONLINE_VALUES)


def table(df):
    rows = [(r.entity_id, r.value) for r in df.collect()]
    assert len(rows) == len(dict(rows))  # one row per key
    return dict(rows)


def test_many_updates_equal_one_table_and_stay_few_folders(spark, work_dir):
    pick = random.Random(3)
    expected = {f"E{i}": "0" for i in range(2000)}
    generations.write_generation(values(spark, expected.items()), work_dir)
    written = []
    for step in range(1, 22):
        batch = {f"E{pick.randrange(2200)}": str(step) for _ in range(20)}
        expected |= batch
        path = onl.upsert(values(spark, batch.items()), work_dir, f"step {step}")
        written.append(spark.read.parquet(path).count() == len(batch))
        assert onl.upsert(values(spark, [("again", "x")]), work_dir, f"step {step}") == path
    assert all(written)
    assert table(onl.read_online(spark, work_dir)) == expected
    in_use = change_sets._in_use(spark, work_dir)
    assert len(in_use) <= change_sets.MAX_SETS and in_use[-1].first == 0
    old = change_sets.replaced_paths(spark, work_dir)
    assert old and not {p.path for p in in_use} & set(old)


def test_table_before_the_first_update_may_lie_elsewhere(spark, work_dir):
    before = values(spark, [("A", "1"), ("B", "1")])
    assert table(onl.read_online(spark, work_dir, before)) == {"A": "1", "B": "1"}
    for step in range(12):
        onl.upsert(values(spark, [("B", str(step)), (f"N{step}", "new")]), work_dir)
    assert table(onl.read_online(spark, work_dir, before)) == {
        "A": "1", "B": "11"} | {f"N{i}": "new" for i in range(12)}


def test_updates_and_merges_cut_off_change_nothing(spark, work_dir):
    generations.write_generation(values(spark, [("A", "1"), ("B", "1")]), work_dir)
    onl.upsert(values(spark, [("A", "2")]), work_dir)
    crashed = onl.upsert(values(spark, [("A", "3")]), work_dir)
    os.remove(f"{crashed}/_SUCCESS")
    assert table(onl.read_online(spark, work_dir)) == {"A": "2", "B": "1"}
    onl.upsert(values(spark, [("B", "4")]), work_dir)
    merged = change_sets.merge(spark, work_dir, ["entity_id", "feature_name"], ONLINE_VALUES, max_sets=1)
    assert fs.exists(spark, merged)
    assert table(onl.read_online(spark, work_dir)) == {"A": "2", "B": "4"}
    os.remove(f"{merged}/_SUCCESS")
    assert table(onl.read_online(spark, work_dir)) == {"A": "2", "B": "4"}


def test_keys_may_be_null(spark, work_dir):
    schema = "k string, j int, n int"
    change_sets.update(spark.createDataFrame([(None, 1, 1), ("a", None, 1)], schema), work_dir, ["k", "j"])
    change_sets.update(spark.createDataFrame([(None, 1, 2)], schema), work_dir, ["k", "j"])
    got = change_sets.read(spark, work_dir, ["k", "j"], schema,
                           spark.createDataFrame([("a", None, 0), ("b", 2, 0)], schema))
    assert {tuple(r) for r in got.collect()} == {(None, 1, 2), ("a", None, 1), ("b", 2, 0)}


def test_replayed_days_are_merged_once(spark, work_dir):
    days = [dt.date(2024, 1, 1 + i) for i in range(10)]
    rows = [("A", "f", i, dt.datetime(2024, 1, 1 + i), day, i) for i, day in enumerate(days)]
    history = spark.createDataFrame(rows, "entity_id string, feature_name string, f int, timestamp timestamp_ntz, date date, seq long")
    assert table(sync.replay_days(history, values(spark, [("B", "1")]), work_dir, days)) == {"A": "9", "B": "1"}
    merged = [name for name in fs.list_dirs(spark, work_dir) if name.startswith(change_sets.MERGED)]
    assert [name.rsplit("-", 1)[0] for name in merged] == ["merged=00000001-00000010"]
