"""Streaming jobs run to completion over the tables present now (``availableNow``): each
stream reads its table's files as they arrive, checkpoints its progress, and can be rerun
to pick up only new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featherlake.session import new_work_dir
from featherlake.sources.tables import read_table, stream_source
from featherlake.streaming import churn_materialization, history_to_online, retrieval_counts


def stream_history_to_online(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the history into the online table and return the table after the last micro-batch."""
    root = root or new_work_dir(spark, "stream-online")
    base = read_table(spark, tables_dir, "online_values")
    folder, only = stream_source(spark, tables_dir, "feature_history")
    q = history_to_online.start(spark, folder, f"{root}/online", f"{root}/checkpoint",
                                path_glob=only)
    q.awaitTermination()
    return history_to_online.online_table(spark, f"{root}/online", base)


def stream_churn_materialization(spark: SparkSession, tables_dir: str,
                                 root: str | None = None) -> DataFrame:
    """Stream extract rows into day histories and return what the sink committed."""
    root = root or new_work_dir(spark, "stream-churn")
    folder, only = stream_source(spark, tables_dir, "churn_extracts")
    q = churn_materialization.start(spark, folder, f"{root}/history", f"{root}/checkpoint",
                                    path_glob=only)
    q.awaitTermination()
    return churn_materialization.read_history(spark, f"{root}/history").select(
        "entity_id", "feature_name", "tenure_months", "has_fiber_optic", "monthly_charges",
        "timestamp", "date")


def stream_retrieval_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the retrieval log into hourly counts and return the committed counts."""
    root = root or new_work_dir(spark, "stream-counts")
    folder, only = stream_source(spark, tables_dir, "retrieval_log")
    q = retrieval_counts.start(spark, folder, f"{root}/counts", f"{root}/checkpoint",
                               path_glob=only)
    q.awaitTermination()
    return retrieval_counts.results(spark, f"{root}/counts")
