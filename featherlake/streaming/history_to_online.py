"""Continuous sync: apply newly arriving history rows to the online table.

A streaming aggregation keeps, per (entity_id, feature_name), the newest non-NULL row seen
so far (latest timestamp, then seq, then value) in Spark's checkpointed state store, so an
older row arriving later never replaces a newer one. In update mode each micro-batch emits
only the keys whose newest row changed, and only those are written: one update of the online table,
named after the checkpoint and the micro-batch (stream rows always replace rows that predate the
stream). A batch replayed after a restart finds itself committed and writes nothing, and other
writers' updates do not count for it: no row is skipped or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featherlake.operators import history as hist
from featherlake.operators import online as onl
from featherlake.sources import generations
from featherlake.sources.schemas import FEATURE_HISTORY


def newest_values(rows: DataFrame) -> DataFrame:
    """Newest non-NULL value per key as online rows stamped with the row's own time; works
    on a stream (as a stateful aggregation) or on a table."""
    rows = hist.keyed(rows).where(F.col("feature_name").isNotNull())
    rows = rows.where(~hist.own_value_is_null(rows))
    best = rows.groupBy("entity_id", "feature_name").agg(
        F.max(F.struct(hist.order_key(rows).alias("o"),
                       hist.own_value_text(rows).alias("value"))).alias("_b"))
    return best.select("entity_id", "feature_name", F.col("_b.value").alias("value"),
                       F.col("_b.o.t").alias("synced_at"))


def start(spark: SparkSession, source_dir: str, online_root: str, checkpoint: str,
          path_glob: str | None = None,
          available_now: bool = True, files_per_trigger: int = 100) -> StreamingQuery:
    """Start the sync stream over Parquet history files arriving in ``source_dir``."""
    reader = (spark.readStream.schema(FEATURE_HISTORY)
              .option("maxFilesPerTrigger", files_per_trigger))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    changes = newest_values(reader.parquet(source_dir))

    def apply(changed: DataFrame, batch_id: int) -> None:
        applied = f"{checkpoint}#{batch_id}"
        if generations.applied_path(spark, online_root, applied):
            # Spark expects every batch's state to be written, also when its rows are not needed
            changed.write.format("noop").mode("overwrite").save()
        else:
            onl.upsert(changed, online_root, applied)

    writer = (changes.writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def online_table(spark: SparkSession, online_root: str, base_online: DataFrame) -> DataFrame:
    """The online table as of the last committed micro-batch; ``base_online`` is the table before the
    stream's first one."""
    return onl.read_online(spark, online_root, base_online)
