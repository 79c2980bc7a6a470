"""Storage layer: generational tables, day-partitioned offline store, key-value export."""

import datetime as dt
import os

from featherlake.operators import online as onl
from featherlake.plans import materialize
from featherlake.sources import fs, generations, kv_sink, offline_store
from featherlake.sources.schemas import FEATURE_HISTORY, ONLINE_VALUES


def _history(spark, rows):
    data = []
    for entity, feature, value, stamp, day, seq in rows:
        row = {f.name: None for f in FEATURE_HISTORY.fields}
        row.update(entity_id=entity, feature_name=feature, timestamp=stamp, date=day, seq=seq)
        row[feature] = value
        data.append(tuple(row[f.name] for f in FEATURE_HISTORY.fields))
    return spark.createDataFrame(data, FEATURE_HISTORY)


D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
T1, T2 = dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 2, 9)


def test_generations_skip_uncommitted_and_are_idempotent(spark, work_dir):
    root = f"{work_dir}/table"
    one = spark.createDataFrame([(1,)], "x int")
    p1 = generations.write_generation(one, root)
    assert generations.latest_path(spark, root) == p1
    # a crashed attempt: a folder with data but no _SUCCESS marker
    crashed = f"{root}/gen=00000002-deadbeef"
    spark.createDataFrame([(99,)], "x int").write.parquet(crashed)
    os.remove(f"{crashed}/_SUCCESS")
    assert generations.latest_path(spark, root) == p1
    p3 = generations.write_generation(spark.createDataFrame([(3,)], "x int"), root, "change 3")
    assert generations.latest_number(spark, root) == 3
    assert generations.write_generation(one, root, "change 3") == p3  # already committed
    assert [r.x for r in generations.read_latest(spark, root, "x int").collect()] == [3]


def test_write_days_replaces_only_written_days(spark, work_dir):
    root = f"{work_dir}/offline"
    offline_store.write_days(_history(spark, [("A", "monthly_charges", 1.0, T1, D1, 1),
                                              ("A", "monthly_charges", 2.0, T2, D2, 2),
                                              ("A", "tenure_months", 5, T1, D1, 3)]), root)
    day2_files = fs.data_file_names(spark, offline_store.partition_path(root, "monthly_charges", D2))
    offline_store.write_days(_history(spark, [("B", "monthly_charges", 7.0, T1, D1, 4)]), root)
    got = {(r.entity_id, r.feature_name, r.date) for r in offline_store.read_store(spark, root).collect()}
    assert got == {("B", "monthly_charges", D1), ("A", "monthly_charges", D2), ("A", "tenure_months", D1)}
    assert fs.data_file_names(spark, offline_store.partition_path(root, "monthly_charges", D2)) == day2_files
    assert offline_store.stored_features(spark, root) == ["monthly_charges", "tenure_months"]


def test_declared_day_without_rows_becomes_empty(spark, work_dir):
    root = f"{work_dir}/offline"
    offline_store.write_days(_history(spark, [("A", "monthly_charges", 1.0, T1, D1, 1)]), root)
    empty = _history(spark, [("A", "monthly_charges", 1.0, T1, D1, 1)]).limit(0)
    offline_store.write_days(empty, root, replaced=[("monthly_charges", D1)])
    assert offline_store.read_store(spark, root).count() == 0
    parts = offline_store.stored_partitions(spark, root).collect()
    assert parts == []  # the day folder exists but holds no data file with rows


def test_older_days_read_newer_columns_as_null(spark, work_dir):
    root = f"{work_dir}/offline"
    old = spark.createDataFrame([("A", "f", 1, T1, D1, 1)],
                                "entity_id string, feature_name string, f int, timestamp timestamp_ntz, "
                                "date date, seq long")
    offline_store.write_days(old, root)
    new = spark.createDataFrame([("A", "f", 2, "x", T2, D2, 2)],
                                "entity_id string, feature_name string, f int, g string, "
                                "timestamp timestamp_ntz, date date, seq long")
    offline_store.write_days(new, root)
    rows = {r.date: r.g for r in offline_store.read_store(spark, root, schema=None).collect()}
    assert rows == {D1: None, D2: "x"}


def test_replace_feature_day_rejects_rows_stamped_elsewhere(spark, work_dir):
    root = f"{work_dir}/offline"
    offline_store.bulk_load(_history(spark, [("A", "monthly_charges", 1.0, T1, D1, 1),
                                             ("A", "monthly_charges", 2.0, T2, D2, 2)]), root)
    rows = _history(spark, [("A", "monthly_charges", 3.0, T2, D1, 5),     # on D2: kept, filed under D2
                            ("B", "monthly_charges", 4.0, T1, D2, 6),     # stamped on D1: rejected
                            ("C", "monthly_charges", 5.0, None, D2, 7)])  # no stamp: rejected
    written, rejected = materialize.replace_feature_day(spark, root, "monthly_charges", D2, rows)
    assert {(r.entity_id, r.monthly_charges, r.date) for r in written.collect()} == {
        ("A", 1.0, D1), ("A", 3.0, D2)}
    assert {r.entity_id for r in rejected.collect()} == {"B", "C"}


def test_compaction_rewrites_only_days_with_repeats(spark, work_dir):
    root = f"{work_dir}/offline"
    rows = [("A", "monthly_charges", 1.0, T1, D1, 1), ("A", "monthly_charges", 1.0, T1, D1, 1),
            ("A", "monthly_charges", 2.0, T2, D2, 2)]
    offline_store.bulk_load(_history(spark, rows), root)
    untouched = fs.data_file_names(spark, offline_store.partition_path(root, "monthly_charges", D2))
    report = {(r.feature_name, r.date): r.rows_removed
              for r in materialize.compact_store(spark, root).collect()}
    assert report == {("monthly_charges", D1): 1}
    assert offline_store.read_store(spark, root).count() == 2
    assert fs.data_file_names(spark, offline_store.partition_path(root, "monthly_charges", D2)) == untouched


def test_kv_export_round_trip_and_rerun(spark, work_dir):
    online = spark.createDataFrame(
        [("0001-XYZ", "tenure_months", "30", dt.datetime(2024, 1, 5, 3, 4, 5, 120000)),
         ("a:b", "monthly_charges", "75.3", dt.datetime(2024, 1, 5))], ONLINE_VALUES)
    store = f"{work_dir}/kv"
    pairs = onl.key_value_pairs(online)
    kv_sink.publish(pairs, kv_sink.DirectoryKVFactory(store), batch_size=1)
    files = sorted(os.listdir(store))
    kv_sink.publish(pairs, kv_sink.DirectoryKVFactory(store), batch_size=1)
    assert sorted(os.listdir(store)) == files  # a rerun writes the same pairs again
    got = {r.key: r.value for r in kv_sink.read_directory_store(spark, store).collect()}
    assert got == {
        "0001-XYZ:tenure_months": "30",
        "0001-XYZ:tenure_months:timestamp": "2024-01-05T03:04:05.120000",
        "a:b:monthly_charges": "75.3",
        "a:b:monthly_charges:timestamp": "2024-01-05T00:00:00.000000",
    }
    rebuilt = {(r.entity_id, r.feature_name): (r.value, r.synced_at)
               for r in onl.rebuild_from_kv(kv_sink.read_directory_store(spark, store)).collect()}
    assert rebuilt == {(r.entity_id, r.feature_name): (r.value, r.synced_at) for r in online.collect()}
