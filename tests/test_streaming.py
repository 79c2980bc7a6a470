"""Streaming jobs fed file by file, stopped and restarted from their checkpoints: the final
result equals the batch answer over all rows, with nothing skipped or applied twice."""

import datetime as dt

from pyspark.sql import functions as F

from featherlake.sources import generations
from featherlake.sources.schemas import CHURN_EXTRACTS, FEATURE_HISTORY, ONLINE_VALUES, RETRIEVAL_LOG
from featherlake.streaming import churn_materialization, history_to_online, retrieval_counts


def _history_row(entity, feature, value, stamp, seq):
    row = {f.name: None for f in FEATURE_HISTORY.fields}
    ts = dt.datetime.fromisoformat(stamp)
    row.update(entity_id=entity, feature_name=feature, timestamp=ts, date=ts.date(), seq=seq)
    row[feature] = value
    return tuple(row[f.name] for f in FEATURE_HISTORY.fields)


def _drop_file(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def test_history_to_online_restarts_without_loss_or_repeat(spark, work_dir):
    landing, root, ckpt = f"{work_dir}/landing", f"{work_dir}/online", f"{work_dir}/ckpt"
    base = spark.createDataFrame(
        [("A", "monthly_charges", "1.0", dt.datetime(2024, 5, 1)),   # replaced by the stream
         ("K", "monthly_charges", "9.9", dt.datetime(2023, 1, 1))],  # never seen: kept
        ONLINE_VALUES)
    _drop_file(spark, [_history_row("A", "monthly_charges", 20.0, "2024-01-02 00:00:00", 2),
                       _history_row("B", "tenure_months", 5, "2024-01-02 00:00:00", 3)],
               FEATURE_HISTORY, landing, "part1")
    q = history_to_online.start(spark, f"{landing}/*", root, ckpt, files_per_trigger=1)
    q.awaitTermination()
    assert len(generations.committed(spark, root)) == 1

    # an older row arriving later never replaces the newer one; a NULL value is skipped
    _drop_file(spark, [_history_row("A", "monthly_charges", 10.0, "2024-01-01 00:00:00", 1),
                       _history_row("B", "tenure_months", None, "2024-01-05 00:00:00", 4),
                       _history_row("C", "customer_gender", "Female", "2024-01-03 00:00:00", 5)],
               FEATURE_HISTORY, landing, "part2")
    _drop_file(spark, [_history_row("B", "tenure_months", 6, "2024-01-04 00:00:00", 6)],
               FEATURE_HISTORY, landing, "part3")
    q = history_to_online.start(spark, f"{landing}/*", root, ckpt, files_per_trigger=1)
    q.awaitTermination()
    assert len(generations.committed(spark, root)) == 3

    # a rerun with nothing new commits nothing
    q = history_to_online.start(spark, f"{landing}/*", root, ckpt, files_per_trigger=1)
    q.awaitTermination()
    assert len(generations.committed(spark, root)) == 3

    got = {(r["entity_id"], r["feature_name"]): (r["value"], r["synced_at"])
           for r in history_to_online.online_table(spark, root, base).collect()}
    assert got == {
        ("A", "monthly_charges"): ("20.0", dt.datetime(2024, 1, 2)),
        ("B", "tenure_months"): ("6", dt.datetime(2024, 1, 4)),
        ("C", "customer_gender"): ("Female", dt.datetime(2024, 1, 3)),
        ("K", "monthly_charges"): ("9.9", dt.datetime(2023, 1, 1)),
    }


def _extract(customer, day, loaded, tenure=1, internet="DSL", charges=10.0):
    row = {f.name: None for f in CHURN_EXTRACTS.fields}
    row.update(customerID=customer, tenure=tenure, InternetService=internet,
               MonthlyCharges=charges, extract_date=dt.date.fromisoformat(day),
               loaded_at=dt.datetime.fromisoformat(loaded))
    return tuple(row[f.name] for f in CHURN_EXTRACTS.fields)


def test_churn_stream_keeps_late_rows_and_survives_restart(spark, work_dir):
    landing, sink, ckpt = f"{work_dir}/landing", f"{work_dir}/history", f"{work_dir}/ckpt"
    first = [_extract("0001-AAAAA", "2024-01-01", "2024-01-01 05:00:00", 3, "Fiber optic", 70.5),
             _extract("0001-AAAAA", "2024-01-01", "2024-01-01 05:00:00", 3, "Fiber optic", 70.5)]
    _drop_file(spark, first, CHURN_EXTRACTS, landing, "part1")
    churn_materialization.start(spark, f"{landing}/*", sink, ckpt, files_per_trigger=1).awaitTermination()
    late = [_extract("0002-BBBBB", "2024-01-01", "2024-01-09 05:00:00", 7, "fiber optic", None),
            _extract(None, "2024-01-02", "2024-01-02 05:00:00")]
    _drop_file(spark, late, CHURN_EXTRACTS, landing, "part2")
    churn_materialization.start(spark, f"{landing}/*", sink, ckpt, files_per_trigger=1).awaitTermination()
    churn_materialization.start(spark, f"{landing}/*", sink, ckpt, files_per_trigger=1).awaitTermination()

    got = churn_materialization.read_history(spark, sink)
    assert got.count() == 9  # three input rows with a key, three features each, repeats kept
    late_rows = got.where(F.col("entity_id") == "0002-BBBBB").collect()
    assert {r["date"] for r in late_rows} == {dt.date(2024, 1, 1)}
    assert {r["timestamp"] for r in late_rows} == {dt.datetime(2024, 1, 9, 5)}
    fiber = {r["entity_id"]: r["has_fiber_optic"] for r in
             got.where(F.col("feature_name") == "has_fiber_optic").collect()}
    assert fiber == {"0001-AAAAA": 1, "0002-BBBBB": 0}


def test_retrieval_counts_add_up_across_batches(spark, work_dir):
    landing, root, ckpt = f"{work_dir}/landing", f"{work_dir}/counts", f"{work_dir}/ckpt"
    t = dt.datetime(2024, 1, 1, 10, 15)
    batch1 = [("online", "E1", "tenure_months", t, None), ("online", "E1", "tenure_months", t, 5.0),
              (None, "E2", None, t, None)]
    batch2 = [("online", "E1", "tenure_months", t + dt.timedelta(minutes=30), None),
              ("offline", "E3", "tenure_months", t - dt.timedelta(days=3), None)]  # late
    _drop_file(spark, batch1, RETRIEVAL_LOG, landing, "part1")
    retrieval_counts.start(spark, f"{landing}/*", root, ckpt, files_per_trigger=1).awaitTermination()
    _drop_file(spark, batch2, RETRIEVAL_LOG, landing, "part2")
    retrieval_counts.start(spark, f"{landing}/*", root, ckpt, files_per_trigger=1).awaitTermination()

    got = {(r["window_start"], r["source"], r["feature_name"]): (r["lookups"], r["online_misses"])
           for r in retrieval_counts.results(spark, root).collect()}
    hour = dt.datetime(2024, 1, 1, 10)
    assert got == {
        (hour, "online", "tenure_months"): (3, 2),
        (hour, None, None): (1, 0),
        (hour - dt.timedelta(days=3), "offline", "tenure_months"): (1, 0),
    }
