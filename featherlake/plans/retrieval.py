"""Feature retrieval over tables of requests.

Every lookup the store answers one entity at a time is answered here for a whole table of
requests in one distributed plan: single-cutoff reads are a filtered newest-row aggregation,
per-request cutoffs go through the window-based as-of join, and online reads are equi-joins to
the online table. Only short lists reach the driver: requested feature names up to a limit, the
TTLs of the features a caller names, and hot entities.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featherlake.functions import times
from featherlake.operators import history as hist
from featherlake.operators import online as onl
from featherlake.operators.asof import HOT_ROWS, asof_features, asof_join
from featherlake.operators.joins import broadcast_if_small


# Requested feature names up to this many are pushed into the history scan as a filter.
MAX_FILTER_NAMES = 10_000


def _feature_rows(history: DataFrame, feature: str) -> DataFrame:
    return hist.keyed(history).where(F.col("feature_name") == F.lit(feature))


def _entities(requests: DataFrame) -> DataFrame:
    return requests.select("entity_id").where(F.col("entity_id").isNotNull()).distinct()


def lookup_as_of(history: DataFrame, requests: DataFrame, feature: str,
                 cutoff: str | dt.datetime | dt.date) -> DataFrame:
    """Newest value (as text) and stamp of ``feature`` at or before ``cutoff`` for each
    distinct requested entity; entities without such a row are absent.

    The newest-row aggregate and the semi-join share their partitioning on entity_id, so
    only the (pre-aggregated) history and the entity list are shuffled, once each.
    """
    rows = _feature_rows(history, feature).where(F.col("timestamp") <= times.ts_literal(cutoff))
    best = hist.newest_values(rows, ("entity_id",), [feature])
    return (best.join(_entities(requests), "entity_id", "left_semi")
            .select("entity_id", "value", "timestamp"))


def lookup_exact_date(history: DataFrame, requests: DataFrame, feature: str,
                      day: str | dt.date) -> DataFrame:
    """Value of ``feature`` from exactly one partition day, per distinct requested entity.
    Every row filed under the day is a candidate; one without a stamp ranks below all
    stamped rows."""
    rows = history.where((F.col("feature_name") == F.lit(feature)) & F.col("entity_id").isNotNull()
                         & (F.col("date") == times.day_literal(day)))
    best = hist.newest_values(rows, ("entity_id",), [feature])
    return (best.join(_entities(requests), "entity_id", "left_semi")
            .select("entity_id", "value", "timestamp"))


def snapshot_as_of(history: DataFrame, features: list[str],
                   cutoff: str | dt.datetime | dt.date) -> DataFrame:
    """Wide table: every entity with a row at or before ``cutoff`` in any listed feature,
    with each feature's newest value typed as stored (miss and NULL hit both NULL).

    One aggregation grouped by entity computes all features at once.
    """
    rows = (hist.keyed(history).where(F.col("feature_name").isin(*features))
            .where(F.col("timestamp") <= times.ts_literal(cutoff)))
    order = hist.order_key(rows, features)
    fn = F.col("feature_name")
    aggs = [F.max(F.when(fn == F.lit(f), F.struct(order.alias("o"), F.col(f).alias("v"))))
            .alias(f) for f in features]
    best = rows.groupBy("entity_id").agg(*aggs)
    return best.select("entity_id", *[F.col(f).getField("v").alias(f) for f in features])


def newest_per_key(history: DataFrame, cutoff: str | dt.datetime | dt.date) -> DataFrame:
    """Newest row per (entity_id, feature_name) at or before ``cutoff``: value text,
    timestamp and seq."""
    rows = (hist.keyed(history).where(F.col("feature_name").isNotNull())
            .where(F.col("timestamp") <= times.ts_literal(cutoff)))
    return hist.newest_values(rows).select(
        "entity_id", "feature_name", "value", "timestamp", "seq")


def point_in_time(requests: DataFrame, history: DataFrame, features: list[str],
                  cutoff: str, key: list[str], ttl: DataFrame | None = None,
                  hot_rows: int = HOT_ROWS) -> DataFrame:
    """Training-set join: each request row gets, per feature, the newest value stamped at or
    before its own ``cutoff`` (typed; NULL when none, or when older than the feature's TTL).

    ``key`` names the request columns to return (every row is kept). ``ttl`` is a
    (feature_name, ttl_days) table with one row per name; a NULL or missing TTL means no limit,
    and an expired newest row gives NULL rather than falling back to older rows.
    """
    requests = requests.select(*dict.fromkeys([*key, "entity_id", cutoff]))
    own_value = {f: F.when(F.col("feature_name") == F.lit(f), F.col(f)) for f in features}
    matched = asof_features(requests, history, cutoff, own_value, features, hot_rows)
    # one row per named feature
    days = {} if ttl is None else {
        row["feature_name"]: row["ttl_days"]
        for row in ttl.where(F.col("feature_name").isin(*features)).collect()}

    def value(feature: str) -> Column:
        newest = F.col(feature)
        if days.get(feature) is None:
            return newest.getField(feature)
        oldest = times.days_before(F.col(cutoff), F.lit(days[feature]))
        return F.when(newest.getField("timestamp") >= oldest, newest.getField(feature))

    return matched.select(*key, *[value(f).alias(f) for f in features])


def offline_vectors(requests: DataFrame, history: DataFrame, now: str | dt.datetime,
                    hot_rows: int = HOT_ROWS) -> DataFrame:
    """Per request: a map from each distinct requested name with a hit at or before its
    cutoff (``as_of``, or ``now`` when NULL) to the value as text. Misses and unknown names
    are left out; NULL or empty lists give an empty map.

    Requests with an ``as_of`` go through the as-of join as they are. Those without one share the
    cutoff ``now``: the newest row of each entity and feature is found once, by aggregation, and
    joined to them, and in that join adaptive execution splits a busy entity's requests.
    """
    long = requests.select("request_id", "entity_id", "source", "as_of",
                           F.explode_outer(F.array_distinct("feature_names")).alias("feature_name"))
    # only the history of names somebody asked for takes part in the join; a short list of
    # names (checked) becomes a filter the Parquet scan applies, a long one is not used
    names = (long.select("feature_name").where(F.col("feature_name").isNotNull()).distinct()
             .limit(MAX_FILTER_NAMES + 1).collect())
    relevant = (history.where(F.col("feature_name").isin([r[0] for r in names]))
                if len(names) <= MAX_FILTER_NAMES else history)
    columns = ["request_id", "entity_id", "source", "feature_name"]
    dated = asof_join(long.where(F.col("as_of").isNotNull()), relevant, "as_of",
                      {"own": hist.own_values(history)}, hot_rows=hot_rows)
    dated = dated.select(*columns, F.col("match").isNotNull().alias("_found"), "match.own.*")
    current = hist.newest_values(hist.keyed(relevant).where(F.col("timestamp") <= times.ts_literal(now)))
    key = F.struct("entity_id", "feature_name").alias("_key")  # a key of its own: only plain shuffles are split
    undated = long.where(F.col("as_of").isNull()).withColumn("_key", key).join(
        current.select(key, F.struct("value").alias("_hit")), "_key", "left")
    matched = dated.select(*columns, F.when(F.col("_found"), F.struct(
        hist.own_value_text(dated, hist.value_columns(history)).alias("value"))).alias("_hit")).unionByName(
        undated.select(*columns, "_hit"))
    entry = F.when(F.col("_hit").isNotNull(),
                   F.struct(F.col("feature_name").alias("key"), F.col("_hit.value").alias("value")))
    return (matched.groupBy("request_id", "entity_id", "source")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("features")))


def online_responses(requests: DataFrame, online: DataFrame, now: str | dt.datetime) -> DataFrame:
    """Per online request: value map and freshness map (seconds since the write) of each
    distinct requested name with a stored value; no hits give empty maps."""
    names = requests.select("request_id", "entity_id", "source",
                            F.explode_outer(F.array_distinct("feature_names")).alias("feature_name"))
    stored = online.select("entity_id", "feature_name", "value", "synced_at")
    joined = onl.with_freshness(names.join(stored, ["entity_id", "feature_name"], "left"), now)
    hit = F.col("value").isNotNull() | F.col("synced_at").isNotNull()
    value_entry = F.when(hit, F.struct(F.col("feature_name").alias("key"), F.col("value").alias("value")))
    fresh_entry = F.when(hit, F.struct(F.col("feature_name").alias("key"),
                                       F.col("freshness_seconds").alias("value")))
    return (joined.groupBy("request_id", "entity_id", "source")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(value_entry))).alias("features"),
                 F.map_from_entries(F.array_sort(F.collect_list(fresh_entry)))
                 .alias("freshness_seconds")))


def retrieve(requests: DataFrame, history: DataFrame, online: DataFrame,
             now: str | dt.datetime, hot_rows: int = HOT_ROWS) -> DataFrame:
    """One response per request: source exactly 'online' reads current values (with
    freshness); every other source (NULL, 'Online', 'batch', ...) reads history as of
    ``as_of`` (``now`` when NULL) and gets an empty freshness map."""
    is_online = F.col("source").eqNullSafe(F.lit("online"))
    on = online_responses(requests.where(is_online), online, now)
    off = offline_vectors(requests.where(~is_online), history, now, hot_rows).withColumn(
        "freshness_seconds", F.create_map().cast(T.MapType(T.StringType(), T.DoubleType())))
    cols = ["request_id", "entity_id", "source", "features", "freshness_seconds"]
    return on.select(*cols).unionByName(off.select(*cols))


def ttl_snapshot(history: DataFrame, ttl: DataFrame, cutoff: str | dt.datetime | dt.date) -> DataFrame:
    """Long snapshot of every catalog feature as of ``cutoff``: newest value per entity,
    blanked and flagged ``expired`` when older than the feature's TTL."""
    t = times.ts_literal(cutoff)
    ttl = broadcast_if_small(ttl.select("feature_name", "ttl_days"))
    rows = hist.keyed(history).where(F.col("timestamp") <= t).join(ttl, "feature_name", "left_semi")
    best = hist.newest_values(rows)
    joined = best.join(ttl, "feature_name", "left")
    expired = F.col("ttl_days").isNotNull() & (
        F.col("timestamp") < times.days_before(t, F.col("ttl_days")))
    return joined.select("entity_id", "feature_name",
                         F.when(expired, F.lit(None).cast("string")).otherwise(F.col("value")).alias("value"),
                         "timestamp", expired.alias("expired"))
