"""Read the feature-store tables from a folder of Parquet files (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featherlake.sources import fs
from featherlake.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` with its declared schema (or ``schema``), never by inference."""
    schema = schema or TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """What to stream for table ``name``: a folder and, where the table is a single file beside
    others, the only file name to take. A table that is a folder takes all files that arrive."""
    path = table_path(folder, name)
    return (path, None) if fs.is_dir(spark, path) else (folder, f"{name}.parquet")


NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def typed_text(text: Column, kind: T.DataType) -> Column:
    """CSV text as ``kind``; text that is no value of that type, and empty text, become NULL."""
    if isinstance(kind, T.StringType):
        return F.nullif(text, F.lit(""))
    if isinstance(kind, T.NumericType):
        text = F.when(text.rlike(NUMBER_TEXT), text)
    return text.try_cast(kind)


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV extract with an explicit schema, columns matched by header name.

    The header alone is read first, so the file's column order does not matter. Columns that
    the header lacks are NULL, further ones are ignored. Files read together must share a
    header; ``parse_csv_files`` reads files that differ.
    """
    raw = spark.read.option("header", "true").csv(path)
    return raw.select(*[(typed_text(raw[f"`{f.name}`"], f.dataType) if f.name in raw.columns
                         else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])


def parse_csv_files(files: DataFrame, schema: T.StructType, name_column: str = "file_name",
                    content_column: str = "content") -> DataFrame:
    """The data lines of CSV files that a table holds as text, one file per row.

    Every file's own header says which field is which column of ``schema``, so files may order
    their columns differently. Missing columns and fields are NULL, further ones are ignored. The
    headers are read first, to learn how many columns the widest file has.
    """
    header = F.regexp_extract(content_column, r"^[^\r\n]*", 0)
    width = files.agg(F.max(F.size(F.split(header, ",")))).first()[0] or 1
    fields = ", ".join(f"f{i} string" for i in range(width))

    def parsed(line: Column) -> Column:
        row = F.from_csv(line, fields, {"maxColumns": str(width + 1)})
        return F.array(*[row[f"f{i}"] for i in range(width)])

    lines = F.split(content_column, r"\r?\n")
    rows = files.select(name_column, lines[0].alias("_header"), F.explode(F.slice(
        lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))).alias("_line")).where("_line <> ''")
    rows = rows.select(name_column, parsed(F.col("_header")).alias("_header"), parsed(F.col("_line")).alias("_line"))
    return rows.select(name_column, *[typed_text(
        F.get("_line", F.array_position("_header", f.name).cast("int") - 1), f.dataType).alias(f.name)
        for f in schema.fields])
