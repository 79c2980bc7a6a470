"""Feature computation: from raw rows to the long history layout.

All features of a run are computed in one projection over one scan of the raw rows, then
turned into history rows with ``inline(array(struct...))``: one output row per input row and
feature, no union of per-feature scans and no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featherlake.functions import transformations, values
from featherlake.functions.times import ts_literal
from featherlake.session import legacy_casts


def project_feature(df: DataFrame, key: str, source: str, feature: str) -> DataFrame:
    """``entity_id`` = the key verbatim, ``feature`` = the source column unchanged."""
    return df.select(F.col(key).alias("entity_id"), F.col(source).alias(feature))


def stamp(df: DataFrame, now: str | dt.datetime | None = None,
          event_time: str | None = None) -> DataFrame:
    """Add ``timestamp``: one run-wide processing time, or the row's own event time."""
    if event_time is not None:
        return df.withColumn("timestamp", F.col(event_time).cast("timestamp_ntz"))
    if now is None:
        raise ValueError("give a run time or an event-time column")
    return df.withColumn("timestamp", ts_literal(now))


def churn_features(df: DataFrame) -> dict[str, Column]:
    """The three churn features materialized from the raw extract, by name."""
    return {
        "tenure_months": F.col("tenure").cast("int"),
        "has_fiber_optic": values.indicator("InternetService", "Fiber optic"),
        "monthly_charges": F.col("MonthlyCharges").cast("double"),
    }


def to_history_rows(wide: DataFrame, features: Mapping[str, T.DataType],
                    keep: tuple[str, ...] = ("entity_id", "timestamp", "date")) -> DataFrame:
    """Long history rows from a wide frame: one row per input row and feature, with
    ``feature_name`` and only that feature's value column set."""
    entries = []
    for name in features:
        cols = [F.lit(name).alias("feature_name")]
        for other, dtype in features.items():
            cols.append((F.col(other) if other == name else F.lit(None).cast(dtype)).alias(other))
        entries.append(F.struct(*cols))
    return wide.select(*keep, F.inline(F.array(*entries))).select(
        "entity_id", "feature_name", *features, *[k for k in keep if k != "entity_id"])


def expression_features(spark: SparkSession, df: DataFrame, key: str,
                        definitions: Mapping[str, str]) -> DataFrame:
    """Evaluate named SQL expressions over ``df`` in one projection.

    Casts inside the expressions behave as in non-ANSI SQL: malformed text becomes NULL and
    decimal text cast to an integer is truncated ('41.7' gives 41).
    """
    with legacy_casts(spark):
        return df.select(F.col(key).alias("entity_id"),
                         *[F.expr(sql).alias(name) for name, sql in definitions.items()])


def long_text_rows(wide: DataFrame, key: str, features: list[str],
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One (feature_name, value text) row per input row and feature; NULL stays NULL."""
    types = {f.name: f.dataType for f in wide.schema.fields}
    texts = [values.as_text(c, types[c]).alias(c) for c in features]
    return (wide.select(F.col(key).alias("entity_id"), *keep, *texts)
            .unpivot(["entity_id", *keep], features, "feature_name", "value"))


def catalog_select_features(spark: SparkSession, table: DataFrame, table_name: str, key: str,
                            catalog_rows: list) -> DataFrame:
    """Run every catalog transformation written exactly as 'SELECT <expr> FROM <table_name>'
    over ``table`` and return long rows (feature_name, entity_id, value text)."""
    definitions = {}
    for row in catalog_rows:
        expr = transformations.select_form_expression(row["transformation"], table_name)
        if expr is not None and transformations.resolves(table, expr):
            definitions[row["name"]] = expr
    if not definitions:
        return spark.createDataFrame([], "feature_name string, entity_id string, value string")
    wide = expression_features(spark, table, key, definitions)
    return long_text_rows(wide, "entity_id", list(definitions)).select(
        "feature_name", "entity_id", "value")


def unpivot_to_text(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Wide per-entity rows to long text rows; ``features`` maps feature name to column."""
    wide = df.select("entity_id", *[F.col(src).alias(name) for name, src in features.items()])
    return long_text_rows(wide, "entity_id", list(features))
