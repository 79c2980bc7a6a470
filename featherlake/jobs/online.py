"""Jobs over the online store, its key-value export and offline-to-online sync."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlake.functions import times, values
from featherlake.jobs.common import DEFAULT_DAY, DEFAULT_NOW, DEFAULT_RUN_TIME
from featherlake.operators import history as hist
from featherlake.operators import online as onl
from featherlake.operators import quality
from featherlake.operators.catalog import ttl_table
from featherlake.operators.joins import broadcast_if_small
from featherlake.plans import retrieval, sync
from featherlake.session import new_work_dir
from featherlake.sources import generations, kv_sink
from featherlake.sources.schemas import ONLINE_VALUES
from featherlake.sources.tables import read_table

ONLINE_COLUMNS = ["entity_id", "feature_name", "value", "synced_at"]


def _online(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "online_values")


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_history")


def upsert_online(spark: SparkSession, tables_dir: str, day: str | dt.date = DEFAULT_DAY,
                  now: str | dt.datetime = DEFAULT_RUN_TIME,
                  online_root: str | None = None) -> DataFrame:
    """Merge day ``day``'s newest non-NULL history values into the online table, as an update that
    writes those values only; returns the table after it."""
    online_root = online_root or new_work_dir(spark, "online")
    onl.upsert(onl.sync_batch(sync.day_rows(_history(spark, tables_dir), day), synced_at=now), online_root)
    return onl.read_online(spark, online_root, _online(spark, tables_dir))


def encode_online_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value key and write-time key of every online value."""
    return onl.key_value_pairs(_online(spark, tables_dir))


def publish_kv(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
               batch_size: int = 500) -> DataFrame:
    """Push every online value and write time to a key-value store (here a file-backed one
    in ``store_dir``) in batches per partition; returns what the store holds afterwards."""
    store_dir = store_dir or new_work_dir(spark, "kv")
    pairs = onl.key_value_pairs(_online(spark, tables_dir))
    kv_sink.publish(pairs, kv_sink.DirectoryKVFactory(store_dir), batch_size)
    return kv_sink.read_directory_store(spark, store_dir)


def decode_online_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-value dump keys split into kind, entity and feature, read from the right."""
    return onl.decode_keys(read_table(spark, tables_dir, "kv_pairs"))


def rebuild_online_from_kv(spark: SparkSession, tables_dir: str,
                           online_root: str | None = None) -> DataFrame:
    """The online table rebuilt from a key-value dump, committed as a new generation."""
    online_root = online_root or new_work_dir(spark, "online")
    rebuilt = onl.rebuild_from_kv(read_table(spark, tables_dir, "kv_pairs"))
    path = generations.write_generation(rebuilt, online_root)
    return spark.read.schema(ONLINE_VALUES).parquet(path)


def iso_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write-time texts of the key-value dump parsed and re-rendered with six fraction digits."""
    kv = read_table(spark, tables_dir, "kv_pairs").where(F.col("key").endswith(":timestamp"))
    parsed = kv.select("key", times.parse_iso("value").alias("written_at"))
    return parsed.select("key", "written_at", times.iso_text("written_at").alias("iso"))


def age_seconds(spark: SparkSession, tables_dir: str,
                now: str | dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Seconds from each online value's write time to now."""
    o = _online(spark, tables_dir)
    return o.select("entity_id", "feature_name",
                    times.seconds_between(times.ts_literal(now), F.col("synced_at")).alias("age_seconds"))


def online_freshness_metrics(spark: SparkSession, tables_dir: str,
                             now: str | dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Age in seconds of every write time recorded in the key-value dump."""
    written = onl.write_times(read_table(spark, tables_dir, "kv_pairs"))
    return written.select("entity_id", "feature_name", "written_at",
                          times.seconds_between(times.ts_literal(now), F.col("written_at"))
                          .alias("freshness_seconds"))


def cast_declared_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online text values restored to each feature's registered type."""
    types = read_table(spark, tables_dir, "feature_catalog").select(
        F.col("name").alias("feature_name"), "data_type")
    joined = _online(spark, tables_dir).join(broadcast_if_small(types), "feature_name", "left")
    return joined.select("entity_id", "feature_name", "data_type",
                         values.parse_declared("value", F.col("data_type"), "int").alias("int_value"),
                         values.parse_declared("value", F.col("data_type"), "double").alias("double_value"),
                         values.parse_declared("value", F.col("data_type"), "string").alias("string_value"))


def online_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored online values for each online request's names; misses are omitted."""
    found = onl.lookup(read_table(spark, tables_dir, "feature_requests"), _online(spark, tables_dir))
    return found.select("request_id", "entity_id", "feature_name", "value")


def online_retrieval_with_freshness(spark: SparkSession, tables_dir: str,
                                    now: str | dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Online values for each online request's names with their age in seconds."""
    found = onl.lookup(read_table(spark, tables_dir, "feature_requests"), _online(spark, tables_dir))
    return onl.with_freshness(found, now).select("request_id", "entity_id", "feature_name",
                                                 "value", "freshness_seconds")


def feature_response(spark: SparkSession, tables_dir: str,
                     now: str | dt.datetime = DEFAULT_NOW) -> DataFrame:
    """One response per online request: a value map and a freshness map of its hits."""
    requests = read_table(spark, tables_dir, "feature_requests").where(F.col("source") == "online")
    return retrieval.online_responses(requests, _online(spark, tables_dir), now).select(
        "request_id", "entity_id", "source", "features", "freshness_seconds")


def sync_feature_day(spark: SparkSession, tables_dir: str, feature: str = "monthly_charges",
                     day: str | dt.date = DEFAULT_DAY, now: str | dt.datetime = DEFAULT_RUN_TIME,
                     online_root: str | None = None) -> DataFrame:
    """Sync one feature's day into the online table; returns the new online table."""
    online_root = online_root or new_work_dir(spark, "online")
    result = sync.sync_day(_history(spark, tables_dir), _online(spark, tables_dir), day, now,
                           online_root, features=[feature])
    if result.generation is None:
        import warnings
        warnings.warn(f"no rows of {feature} on {day}; online table unchanged")
    return result.online.select(*ONLINE_COLUMNS)


def sync_all_features_day(spark: SparkSession, tables_dir: str, day: str | dt.date = DEFAULT_DAY,
                          now: str | dt.datetime = DEFAULT_RUN_TIME,
                          online_root: str | None = None) -> DataFrame:
    """Sync every stored feature's day in one upsert; returns a status row per feature."""
    online_root = online_root or new_work_dir(spark, "online")
    result = sync.sync_day(_history(spark, tables_dir), _online(spark, tables_dir), day, now,
                           online_root)
    return result.status


def replay_sync_days(spark: SparkSession, tables_dir: str, days: list[dt.date] | None = None,
                     online_root: str | None = None) -> DataFrame:
    """Every day synced in date order from the current online table, one committed update per
    day; returns the final table."""
    online_root = online_root or new_work_dir(spark, "online")
    return sync.replay_days(_history(spark, tables_dir), _online(spark, tables_dir),
                            online_root, days).select(*ONLINE_COLUMNS)


def online_offline_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each online value beside the newest offline value of its key, with a match status."""
    h = _history(spark, tables_dir)
    numeric = [c for c, t in hist.value_types(h).items()
               if t.typeName() in ("integer", "long", "short", "byte", "float", "double")]
    return quality.consistency(_online(spark, tables_dir), h, numeric)


def stale_online_values(spark: SparkSession, tables_dir: str,
                        now: str | dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Online values written longer ago than their feature's catalog TTL."""
    ttl = ttl_table(read_table(spark, tables_dir, "feature_catalog"))
    return quality.stale_values(_online(spark, tables_dir), ttl, now)
