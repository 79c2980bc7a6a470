"""Catalog upkeep: feature groups, feature definitions and lineage as Spark tables.

Registration is a bulk operation: a table of candidates is validated with joins against the
current catalog, accepted rows get new ids above every existing id, and the result is
written as the catalog's next generation. Names compare exactly (case and spaces matter).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featherlake.functions import times, transformations
from featherlake.operators.ids import assign_ids
from featherlake.operators.joins import broadcast_if_small


def _max_id(df: DataFrame, column: str = "id") -> int:
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def resolve_groups(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``feature_group_id`` (exact name match) and ``resolved`` (matched, or no group
    named). Unmatched and NULL names get a NULL id."""
    g = broadcast_if_small(groups.select(F.col("name").alias("_gname"),
                                         F.col("id").alias("feature_group_id")))
    joined = candidates.join(g, candidates["group_name"] == g["_gname"], "left")
    return joined.withColumn(
        "resolved", F.col("group_name").isNull() | F.col("_gname").isNotNull()).drop("_gname")


def describe(ids: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct requested id: ``found`` and the table's columns (NULL if unknown)."""
    wanted = ids.select(F.col("id").cast("bigint").alias("id")).where(F.col("id").isNotNull()).distinct()
    t = table.select("id", *columns).withColumn("_found", F.lit(True))
    return (wanted.join(t, "id", "left")
            .select("id", F.coalesce("_found", F.lit(False)).alias("found"), *columns))


def register_groups(candidates: DataFrame, groups: DataFrame,
                    now: str | dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Register the distinct group names of ``candidates`` (columns request_id, group_name,
    owner). Returns (outcomes, new groups table).

    Outcome per distinct name: 'exists' (with the stored id, owner, created_at), 'rejected'
    for NULL, otherwise 'created' with a new id and created_at = ``now``; the owner is the
    one of the name's earliest request.
    """
    first = (candidates.groupBy("group_name")
             .agg(F.min_by("owner", "request_id").alias("owner")))
    existing = groups.select(F.col("name").alias("group_name"), F.col("id").alias("_id"),
                             F.col("owner").alias("_owner"), F.col("created_at").alias("_created"))
    joined = first.join(existing, "group_name", "left")
    new_names = joined.where(F.col("group_name").isNotNull() & F.col("_id").isNull())
    created = assign_ids(new_names.select("group_name", "owner"), ["group_name"],
                         _max_id(groups) + 1, "id")
    created = created.withColumn("created_at", times.ts_literal(now))
    outcomes = (joined.join(created.select("group_name", F.col("id").alias("_new_id"),
                                           F.col("created_at").alias("_new_created")),
                            "group_name", "left")
                .select("group_name",
                        F.when(F.col("group_name").isNull(), "rejected")
                        .when(F.col("_id").isNotNull(), "exists")
                        .otherwise("created").alias("outcome"),
                        F.coalesce("_id", "_new_id").alias("id"),
                        F.when(F.col("group_name").isNull(), None)
                        .when(F.col("_id").isNotNull(), F.col("_owner"))
                        .otherwise(F.col("owner")).alias("owner"),
                        F.coalesce("_created", "_new_created").alias("created_at")))
    new_table = groups.unionByName(created.select(
        "id", F.col("group_name").alias("name"), F.lit(None).cast("string").alias("description"),
        "owner", "created_at"))
    return outcomes, new_table


def register_definitions(requests: DataFrame, groups: DataFrame, catalog: DataFrame,
                         now: str | dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Validate candidate definitions in order (first failure wins): 'no_name', 'no_type',
    'unknown_group', 'exists', 'duplicate' (an earlier request of the name passed), else
    'accepted'. Returns (outcome per request, new catalog table)."""
    g = broadcast_if_small(groups.select(F.col("name").alias("group_name"), F.col("id").alias("_gid")))
    known = broadcast_if_small(catalog.select(F.col("name").alias("name"), F.lit(True).alias("_exists")))
    checked = (requests.join(g, "group_name", "left").join(known, "name", "left")
               .withColumn("_pre", F.when(F.col("name").isNull(), "no_name")
                           .when(F.col("data_type").isNull(), "no_type")
                           .when(F.col("group_name").isNotNull() & F.col("_gid").isNull(),
                                 "unknown_group")
                           .when(F.col("_exists"), "exists")))
    # among requests passing the checks so far, only the earliest of each name is accepted
    passing = checked.where(F.col("_pre").isNull())
    firsts = passing.groupBy("name").agg(F.min("request_id").alias("_first"))
    decided = (checked.join(firsts, "name", "left")
               .withColumn("outcome", F.coalesce(
                   F.col("_pre"),
                   F.when(F.col("request_id") == F.col("_first"), "accepted")
                   .otherwise("duplicate"))))
    accepted = assign_ids(decided.where(F.col("outcome") == "accepted"), ["request_id"],
                          _max_id(catalog) + 1, "feature_id")
    ts = times.ts_literal(now)
    outcomes = (decided.join(accepted.select("request_id", "feature_id"), "request_id", "left")
                .select("request_id", "name", "outcome", "feature_id",
                        F.when(F.col("outcome") == "accepted", F.col("_gid"))
                        .alias("feature_group_id"),
                        F.coalesce(F.col("version"), F.lit(1)).cast("int").alias("version")))
    new_rows = accepted.select(
        F.col("feature_id").alias("id"), "name", F.col("_gid").alias("feature_group_id"),
        "data_type", "description", "transformation", "source_table",
        F.coalesce(F.col("version"), F.lit(1)).cast("int").alias("version"), "ttl_days",
        ts.alias("created_at"), ts.alias("last_updated"))
    return outcomes, catalog.unionByName(new_rows)


def touch_last_updated(catalog: DataFrame, names: list[str], now: str | dt.datetime) -> DataFrame:
    """The catalog with ``last_updated = now`` on rows whose name is in ``names``."""
    hit = F.col("name").isin(list(dict.fromkeys(names)))
    return catalog.withColumn("last_updated",
                              F.when(hit, times.ts_literal(now)).otherwise(F.col("last_updated")))


def lineage(spark: SparkSession, catalog_rows: list, tables: dict[str, DataFrame]) -> DataFrame:
    """(feature_id, feature_name, upstream_table, upstream_column) for every catalog feature:
    the source-table columns its transformation cannot be analysed without.

    Works on the catalog's definitions (metadata, one row per feature) and on table schemas
    only; no table data is read.
    """
    rows = []
    for row in catalog_rows:
        parsed = transformations.parse(row["transformation"])
        table_name = row["source_table"]
        if parsed is None or table_name not in tables:
            continue
        if parsed.table is not None and parsed.table != table_name:
            continue
        for column in transformations.referenced_columns(tables[table_name], parsed.expression):
            rows.append((row["id"], row["name"], table_name, column))
    return spark.createDataFrame(
        rows, "feature_id bigint, feature_name string, upstream_table string, upstream_column string")


def ttl_table(catalog: DataFrame) -> DataFrame:
    """feature_name -> ttl_days (NULL means no limit), one row per catalog name."""
    w = Window.partitionBy("name").orderBy(F.col("id").desc())
    return (catalog.select("name", "ttl_days", F.row_number().over(w).alias("_rn"))
            .where(F.col("_rn") == 1)
            .select(F.col("name").alias("feature_name"), "ttl_days"))
