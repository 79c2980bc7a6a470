"""The online store: one current text value per (entity_id, feature_name).

Long table ``entity_id, feature_name, value, synced_at``. Updates are upserts: a batch of
values replaces the stored row of each of its keys and every other key survives. Only the batch is
written; readers lay it over the table (see ``featherlake.sources.change_sets``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlake.functions import keys, times
from featherlake.operators import history as hist
from featherlake.sources import change_sets
from featherlake.sources.schemas import ONLINE_VALUES

ONLINE_COLUMNS = ("entity_id", "feature_name", "value", "synced_at")


def sync_batch(history: DataFrame, synced_at: str | dt.datetime,
               features: list[str] | None = None) -> DataFrame:
    """Newest non-NULL value per (entity_id, feature_name) of ``history`` as online rows.

    NULL values never reach the online store (they are skipped, not deleted). ``synced_at``
    is the batch's write time.
    ``features`` (when ``history`` holds only those) keeps other value columns unread.
    """
    rows = hist.keyed(history).where(F.col("feature_name").isNotNull())
    rows = rows.where(~hist.own_value_is_null(rows, features))
    best = hist.newest_values(rows, features=features)
    return best.select("entity_id", "feature_name", "value", times.ts_literal(synced_at).alias("synced_at"))


def upsert(batch: DataFrame, online_root: str, applied: str | None = None, merging: bool = True) -> str:
    """Commit ``batch`` to the online table at ``online_root``: its rows win per key (exact
    comparison), and keys absent from it keep their row. ``applied`` names an update that must not
    be applied twice; ``merging`` as in ``change_sets.update``. Returns the folder written."""
    return change_sets.update(batch.select(*ONLINE_COLUMNS), online_root, hist.KEYS, applied, merging)


def read_online(spark: SparkSession, online_root: str, before: DataFrame | None = None) -> DataFrame:
    """The online table after the last committed update of ``online_root``; ``before`` is the table
    before the first update, where it is stored elsewhere."""
    before = None if before is None else before.select(*ONLINE_COLUMNS)
    return change_sets.read(spark, online_root, hist.KEYS, ONLINE_VALUES, before)


def requested_names(requests: DataFrame, online_only: bool = True) -> DataFrame:
    """One row per request and distinct requested name (NULL names and lists give none)."""
    reqs = requests.where(F.col("source") == F.lit("online")) if online_only else requests
    return (reqs.select("request_id", "entity_id", "source",
                        F.explode(F.array_distinct(F.col("feature_names"))).alias("feature_name"))
            .where(F.col("feature_name").isNotNull()))


def lookup(requests: DataFrame, online: DataFrame) -> DataFrame:
    """Stored values for each online request's distinct names; misses are omitted."""
    names = requested_names(requests)
    return names.join(online, ["entity_id", "feature_name"], "inner")


def with_freshness(df: DataFrame, now: str | dt.datetime, name: str = "freshness_seconds") -> DataFrame:
    """Seconds from ``synced_at`` to ``now``; negative when written after ``now``."""
    return df.withColumn(name, times.seconds_between(times.ts_literal(now), F.col("synced_at")))


def key_value_pairs(online: DataFrame) -> DataFrame:
    """Two pairs per online row: the value key and its ':timestamp' companion."""
    return online.select(F.inline(F.array(
        F.struct(keys.value_key("entity_id", "feature_name").alias("key"),
                 F.col("value").alias("value")),
        F.struct(keys.timestamp_key("entity_id", "feature_name").alias("key"),
                 times.iso_text("synced_at").alias("value")))))


def decode_keys(kv: DataFrame) -> DataFrame:
    """Split dump keys into (kind, entity_id, feature_name), reading from the right."""
    key = F.col("key")
    ts_key = keys.is_timestamp_key(key)
    body = F.when(ts_key, keys.strip_timestamp_suffix(key)).otherwise(key)
    return (kv.where(key.contains(":"))
            .select("key",
                    F.when(ts_key, F.lit("timestamp")).otherwise(F.lit("value")).alias("kind"),
                    keys.left_of_last_colon(body).alias("entity_id"),
                    keys.right_of_last_colon(body).alias("feature_name"),
                    "value"))


def rebuild_from_kv(kv: DataFrame) -> DataFrame:
    """The long online table from a key-value dump: value keys joined to their write times."""
    key = F.col("key")
    value_rows = decode_keys(kv.where(~key.endswith(keys.TIMESTAMP_SUFFIX)))
    stamps = kv.where(key.endswith(keys.TIMESTAMP_SUFFIX)).select(
        F.col("key").alias("_ts_key"), times.parse_iso("value").alias("synced_at"))
    joined = value_rows.join(
        stamps, F.concat(value_rows["key"], F.lit(keys.TIMESTAMP_SUFFIX)) == stamps["_ts_key"],
        "left")
    return joined.select(*ONLINE_COLUMNS)


def write_times(kv: DataFrame) -> DataFrame:
    """(entity_id, feature_name, written_at) of every timestamp key whose value parses."""
    decoded = decode_keys(kv).where(F.col("kind") == "timestamp")
    return (decoded.select("entity_id", "feature_name",
                           times.parse_iso("value").alias("written_at"))
            .where(F.col("written_at").isNotNull()))
