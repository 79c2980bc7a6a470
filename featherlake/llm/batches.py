"""Shared plumbing: tables in the shared work folder, and bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from featherlake.session import new_work_dir

SLICE_BYTES = 4_000_000  # text handled at once in a Python worker


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    The copy cuts the lineage and survives lost executors, so costly Python stages run once.
    """
    path = new_work_dir(df.sparkSession, f"llm-{label}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``limit`` bytes of ``column``.

    A row longer than the limit comes alone and whole.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def lowered_words(text: bytes | None) -> list[bytes]:
    """The text's words with A-Z in lower case; blanks are space and bytes 9 to 13."""
    return (text or b"").lower().split()
