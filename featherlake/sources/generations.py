"""Generational tables: whole-table replacement on plain Parquet without a table format.

Each write goes to a new folder ``<root>/gen=<N>-<attempt>``. Spark's file committer writes
the ``_SUCCESS`` marker only after every task has committed, and readers open the highest
generation number that has the marker, so a reader sees the old table or the new one, never
a mix. A crashed write leaves a folder without the marker, which readers skip; it is never
deleted, and a retry writes a fresh attempt folder. A table may be read while its next
generation is being written, which an overwrite of the same path cannot do. One writer per
table is assumed.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from featherlake.sources import fs

PREFIX = "gen="
CHANGES = "-changes"  # in the name of a generation that holds changed rows only


def _parse(name: str) -> int | None:
    if not name.startswith(PREFIX):
        return None
    number = name[len(PREFIX):].split("-", 1)[0]
    return int(number) if number.isdigit() else None


def folders(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(number, folder) of every generation, committed or not, oldest first."""
    out = []
    for name in fs.list_dirs(spark, root):
        number = _parse(name)
        if number is not None:
            out.append((number, f"{root.rstrip('/')}/{name}"))
    return sorted(out)


def committed(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(number, folder) of every committed generation, oldest first."""
    return [(n, p) for n, p in folders(spark, root) if fs.exists(spark, f"{p}/_SUCCESS")]


def latest_path(spark: SparkSession, root: str) -> str | None:
    done = committed(spark, root)
    return done[-1][1] if done else None


def latest_number(spark: SparkSession, root: str) -> int:
    """Number of the newest committed generation, 0 when there is none."""
    done = committed(spark, root)
    return done[-1][0] if done else 0


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest committed generation, or an empty table when none exists."""
    path = latest_path(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _mark(applied: str) -> str:
    return "-t" + hashlib.sha256(applied.encode()).hexdigest()[:20]


def applied_path(spark: SparkSession, root: str, applied: str) -> str | None:
    """The committed generation that holds the change named ``applied``, if there is one."""
    return next((p for _, p in folders(spark, root)
                 if p.endswith(_mark(applied)) and fs.exists(spark, f"{p}/_SUCCESS")), None)


def write_generation(df: DataFrame, root: str, applied: str | None = None, changes: bool = False) -> str:
    """Write ``df`` as the next generation of ``root`` and return its folder. With ``changes`` it
    holds only changed rows, to be read through ``featherlake.sources.change_sets``.

    ``applied`` names the change that the generation brings, for instance a stream's batch. A
    change that is already committed is not written again, whatever other writers have
    committed before or since, so a step can be repeated after a restart.
    """
    spark = df.sparkSession
    if applied is not None and (path := applied_path(spark, root, applied)):
        return path
    earlier = folders(spark, root)
    number = (earlier[-1][0] + 1) if earlier else 1
    path = (f"{root.rstrip('/')}/{PREFIX}{number:08d}{CHANGES if changes else ''}-{uuid.uuid4().hex[:8]}"
            f"{_mark(applied) if applied else ''}")
    df.write.mode("errorifexists").parquet(path)
    return path
