"""Materialization outages and the lookups that were answered with stale values meanwhile.

A feature's runs are a history of one value, "failed", so its outages are the validity intervals in
which that value was 1. Outages of one feature do not overlap, so a lookup belongs to the newest one
that started before it, if that had not ended: an as-of join instead of a join on ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlake.operators.asof import asof_join
from featherlake.operators.intervals import validity_intervals
from featherlake.operators.parts import HOT_ROWS


def single_names(log: DataFrame) -> DataFrame:
    """``log`` with one row per feature where ``feature_name`` is the text of a list of names."""
    name = F.col("feature_name")
    listed = F.regexp_extract_all(name, F.lit(r"""'([^']*)'|"([^"]*)\""""), F.lit(0))
    names = F.when(name.rlike(r"^\s*\[.*\]\s*\z"), F.transform(listed, lambda n: F.substring(n, F.lit(2), F.length(n) - 2)))
    return log.withColumn("feature_name", F.explode(F.array_distinct(F.coalesce(names, F.array(name)))))


def outages(log: DataFrame, hot_rows: int | None = HOT_ROWS) -> DataFrame:
    """``feature_name, started_at, recovered_at, failed_runs`` of every series of failed run times of a
    feature without a success between them. ``recovered_at`` is the next success, NULL if none
    follows; ``failed_runs`` counts distinct times. At equal times a success outweighs failures.
    Records without a name or time, and with another status, are ignored."""
    failed = F.col("status") == "failed"
    runs = single_names(log.where(F.col("status").isin("failed", "success"))).select(
        F.col("feature_name").alias("entity_id"), F.lit("failed").alias("feature_name"), failed.cast("int").alias("failed"),
        F.col("materialized_at").alias("timestamp"), (~failed).cast("long").alias("seq"))
    return validity_intervals(runs, hot_rows).where("value = '1'").select(
        F.col("entity_id").alias("feature_name"), F.col("valid_from").alias("started_at"),
        F.col("valid_to").alias("recovered_at"), F.col("updates").alias("failed_runs"))


def outage_impact(log: DataFrame, retrievals: DataFrame, hot_rows: int | None = HOT_ROWS) -> DataFrame:
    """``outages`` with ``lookups``, the retrievals of the feature from the start on and before the
    recovery, and ``entities``, the distinct ones among them."""
    found = outages(log, hot_rows).checkpoint()  # read by the join and by the report
    starts = found.select(F.col("feature_name").alias("entity_id"), F.lit("outage").alias("feature_name"),
                          F.col("started_at").alias("timestamp"), F.lit(0).cast("long").alias("seq"), "recovered_at")
    lookups = retrievals.where(F.col("feature_name").isNotNull() & F.col("retrieved_at").isNotNull()).select(
        F.col("feature_name").alias("entity_id"), F.lit("outage").alias("feature_name"), "retrieved_at",
        F.col("entity_id").alias("_looked_up"))
    hit = asof_join(lookups, starts, "retrieved_at", {"recovered_at": F.col("recovered_at")}, features=[], hot_rows=hot_rows)
    stale = F.col("match").isNotNull() & (F.col("match.recovered_at").isNull()
                                          | (F.col("retrieved_at") < F.col("match.recovered_at")))
    # one row per entity first, so that no task counts all entities of an outage
    per_entity = hit.where(stale).groupBy(F.col("entity_id").alias("feature_name"), F.col("match.timestamp").alias("started_at"),
                                          "_looked_up").agg(F.count(F.lit(1)).alias("_n"))
    impact = per_entity.groupBy("feature_name", "started_at").agg(
        F.sum("_n").alias("lookups"), F.count("_looked_up").alias("entities"))
    return found.join(impact, ["feature_name", "started_at"], "left").select(
        *found.columns, *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("lookups", "entities")])
