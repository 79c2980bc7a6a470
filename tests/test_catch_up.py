"""Late extracts: only the days they belong to are rewritten, and a second run writes nothing."""

import datetime as dt
import glob
import os

import pytest

from featherlake.plans import catch_up
from featherlake.plans.isolation import run_by_halves
from featherlake.sources import offline_store
from featherlake.sources.tables import read_table

from conftest import data_dir


def test_only_affected_days_are_rewritten(spark, work_dir):
    extracts = read_table(spark, data_dir("odd"), "churn_extracts")
    last, now, root = dt.datetime(2024, 2, 15), dt.datetime(2024, 3, 1), f"{work_dir}/offline"

    def files():
        return {os.path.basename(os.path.dirname(p)) + p: os.stat(p).st_mtime_ns for p in glob.glob(f"{root}/f*/*/*.parquet")}

    catch_up.catch_up(extracts, root, None, last)
    before = files()
    days, written = catch_up.catch_up(extracts, root, last, now)
    after = files()
    assert written and set(written) <= set(days)
    changed = {p.split("date=")[1][:10] for p in before.keys() ^ after.keys()}
    assert changed == {str(day) for day in written}
    assert catch_up.catch_up(extracts, root, last, now) == (days, [])
    assert files() == after
    # all at once gives the same store
    catch_up.catch_up(extracts, f"{work_dir}/other", None, now)
    rows = lambda folder: sorted(map(str, offline_store.read_store(spark, folder).collect()))
    assert rows(root) == rows(f"{work_dir}/other")


def test_statistics_follow_every_write(spark, work_dir):
    extracts = read_table(spark, data_dir("odd"), "churn_extracts")
    for until in ("2024-02-01", "2024-02-20"):
        catch_up.catch_up(extracts, work_dir, None, dt.datetime.fromisoformat(until))
        stored = offline_store.read_store(spark, work_dir)
        rows = {(r.feature_name, r.date): r.row_count for r in offline_store.stored_partitions(spark, work_dir).collect()}
        assert rows == {(r.feature_name, r.date): r["count"] for r in stored.groupBy("feature_name", "date").count().collect()}
    held = offline_store.latest_partitions(spark, work_dir)
    assert {r.last_date for r in held.collect()} == {max(day for _, day in rows)}
    assert not any("feature_name=" in f for f in held.inputFiles())
    offline_store.recount(spark, work_dir)
    assert {(r.feature_name, r.date): r.row_count for r in offline_store.stored_partitions(spark, work_dir).collect()} == rows


@pytest.mark.parametrize("bad", [set(), {"f3"}, {"f0", "f7"}, {f"f{i}" for i in range(9)}])
def test_bad_names_are_found_by_halves(bad):
    runs = []

    def work(names):
        runs.append(names)
        if bad & set(names):
            raise ValueError(names)
        return names

    done, failed = run_by_halves([f"f{i}" for i in range(9)], work)
    assert set(failed) == bad and sorted(sum(done, [])) == sorted({f"f{i}" for i in range(9)} - bad)
    assert len(runs) <= 1 + 8 * len(bad)
