"""Dense, ordered surrogate ids assigned without funnelling rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featherlake.session import checkpoint_root


def assign_ids(df: DataFrame, order: list[str | Column], start: Column | int,
               name: str = "id") -> DataFrame:
    """Number the rows ``start, start + 1, ...`` in ``order`` (which must be unique).

    Rows are range-partitioned on ``order``; each partition numbers its own rows and adds
    the count of all earlier partitions. Only one row per partition (its count) is gathered
    in a single task, never the rows themselves.
    """
    checkpoint_root(df.sparkSession)
    start = F.lit(start) if isinstance(start, int) else start
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)  # partition ids must not change between uses
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (start + F.col("_offset") + local - 1).cast("bigint"))
            .drop("_part", "_offset"))
