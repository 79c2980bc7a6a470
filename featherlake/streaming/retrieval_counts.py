"""Hourly retrieval counts per source and feature from the retrieval log read as a stream.

A windowed streaming aggregation in update mode emits the new totals of every
(hour, source, feature) group a micro-batch touched. There is no watermark, so a row counts
however late it arrives; the state holds one row per group (hours x sources x features),
which grows with the time span, not with the log volume. Each micro-batch writes the touched groups
only, as one update of the results table that is named after the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featherlake.sources import change_sets, generations
from featherlake.sources.schemas import RETRIEVAL_LOG

KEYS = ["window_start", "source", "feature_name"]
RESULT_SCHEMA = ("window_start timestamp_ntz, window_end timestamp_ntz, source string, "
                 "feature_name string, lookups bigint, online_misses bigint")


def hourly_counts(log: DataFrame) -> DataFrame:
    """Lookups and online misses (source exactly 'online' without freshness) per hour,
    source and feature; NULL sources and names form their own groups."""
    miss = (F.col("source") == F.lit("online")) & F.col("freshness_seconds").isNull()
    return (log.groupBy(F.window("retrieved_at", "1 hour").alias("w"), "source", "feature_name")
            .agg(F.count(F.lit(1)).alias("lookups"), F.count(F.when(miss, 1)).alias("online_misses"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "source", "feature_name", "lookups", "online_misses"))


def start(spark: SparkSession, source_dir: str, results_root: str, checkpoint: str,
          path_glob: str | None = None, available_now: bool = True,
          files_per_trigger: int = 100) -> StreamingQuery:
    reader = (spark.readStream.schema(RETRIEVAL_LOG)
              .option("maxFilesPerTrigger", files_per_trigger))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    counts = hourly_counts(reader.parquet(source_dir))

    def apply(batch: DataFrame, batch_id: int) -> None:
        applied = f"{checkpoint}#{batch_id}"
        if generations.applied_path(spark, results_root, applied):
            # Spark expects every batch's state to be written, also when its rows are not needed
            batch.write.format("noop").mode("overwrite").save()
        else:
            change_sets.update(batch, results_root, KEYS, applied)

    writer = (counts.writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def results(spark: SparkSession, results_root: str) -> DataFrame:
    return change_sets.read(spark, results_root, KEYS, RESULT_SCHEMA)
