"""Continuous materialization of the churn features from arriving extract rows.

Each extract row becomes three history rows stamped with its own ``loaded_at`` and filed
under its ``extract_date``; late rows are kept (there is no watermark to drop them). The
file sink appends to the history partitioned by (feature_name, date) and records every
committed micro-batch in its metadata log, so a restart from the checkpoint neither
duplicates nor skips rows; readers of the sink folder see committed batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featherlake.plans.materialize import churn_history_rows
from featherlake.sources.schemas import CHURN_EXTRACTS


def start(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
          path_glob: str | None = None, available_now: bool = True,
          files_per_trigger: int = 100) -> StreamingQuery:
    reader = (spark.readStream.schema(CHURN_EXTRACTS)
              .option("maxFilesPerTrigger", files_per_trigger))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    rows = churn_history_rows(reader.parquet(source_dir), F.col("loaded_at"))
    writer = (rows.writeStream.format("parquet").partitionBy("feature_name", "date")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink_dir)


def read_history(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Rows of every committed micro-batch (the sink's metadata log decides which files)."""
    return spark.read.parquet(sink_dir)
