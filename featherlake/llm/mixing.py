"""Mix sources to target token weights by entropy balancing.

Every document gets a rate, the number of times the mix should take it. Of all rates from 0 to
``MAX_COPIES`` that give each source its target tokens, the chosen ones stay closest (in relative
entropy) to taking every document once. They have the form ``exp(b * size)``, cut off at the limit:
a source that must shrink gives up its longest documents first, and one that must grow repeats them
first, so as many different documents as possible stay in the mix. The multiplier ``b`` of each
source is found by Newton steps on the convex dual; a step is one distributed sum over the counts of
(source, size). Rates are then rounded to whole copies so that the words taken follow them closely.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featherlake.llm.batches import stored

MAX_COPIES = 3
GROUP_ROWS = 2000  # documents rounded together
TOLERANCE = 1e-6
MAX_STEPS = 100


def fill_targets(sizes: Mapping[str | None, float], weights: Mapping[str | None, float],
                 total: float, most: float = MAX_COPIES) -> dict[str | None, float]:
    """Share ``total`` by weight; no source gets over ``most`` times its size.

    What a full source leaves over is shared again by weight among the others.
    """
    targets, left, open_ = {}, float(total), {k for k in sizes if weights[k] > 0}
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if unit * weights[k] > most * sizes[k]}
        if not full:
            return {k: 0.0 for k in sizes} | targets | {k: unit * weights[k] for k in open_}
        for k in full:
            targets[k] = float(most * sizes[k])
            left -= targets[k]
        open_ -= full
    return {k: 0.0 for k in sizes} | targets


def balance(counts: DataFrame, targets: Mapping[int, float], most: float = MAX_COPIES) -> dict[int, tuple[float, float]]:
    """The multiplier and unit ``(b, unit)`` of every source's rates ``min(most, exp(b * size / unit))``.

    ``counts (key, size, n)`` counts the documents of each size, ``targets`` names the tokens wanted of
    each key, at most ``most`` times those there are. A step sums the tokens taken and their slope over
    all counts, and one row per source comes back. Sources whose target is zero are left out.
    """
    spark, size = counts.sparkSession, F.col("size")
    counts = counts.where("size > 0")
    state = {}
    for r in counts.groupBy("key").agg(F.sum("n").alias("docs"), F.sum(F.col("n") * size).alias("words")).collect():
        if (target := targets[r["key"]]) > 0:
            unit = r["words"] / r["docs"]
            # sizes are at least 1, so with these multipliers no source takes too much, and all take the most
            low, high = min(0.0, unit * math.log(target / r["words"])), unit * math.log(most)
            state[r["key"]] = [high if target >= most * (1 - TOLERANCE) * r["words"] else 0.0, unit, low, high]
    for _ in range(MAX_STEPS if state else 0):
        now = F.broadcast(spark.createDataFrame([(k, b, unit) for k, (b, unit, *_) in state.items()],
                                                "key int, b double, unit double"))
        z = size / F.col("unit")
        # beyond the limit the exponent is of no interest, and might overflow
        rate = F.exp(F.least(F.col("b") * z, F.lit(math.log(most))))
        sums = counts.join(now, "key").groupBy("key").agg(
            F.sum(F.col("n") * size * rate).alias("taken"),
            F.sum(F.when(rate < most, F.col("n") * size * z * rate).otherwise(0.0)).alias("slope")).collect()
        worst = max(abs(r["taken"] / targets[r["key"]] - 1) for r in sums)
        if worst < TOLERANCE:
            return {k: (b, unit) for k, (b, unit, *_) in state.items()}
        for r in sums:
            held, missing = state[r["key"]], targets[r["key"]] - r["taken"]
            if abs(missing) >= TOLERANCE / 2 * targets[r["key"]]:
                held[2 if missing > 0 else 3] = held[0]
                newton = held[0] + missing / r["slope"] if r["slope"] else math.inf
                held[0] = newton if held[2] < newton < held[3] else (held[2] + held[3]) / 2
    if state:
        raise ArithmeticError(f"rates still miss a target by {worst:.2%} after {MAX_STEPS} steps")
    return {}


class Rounding:
    """Rounds rates to whole copies for the documents of a group, taken from long to short.

    Each rate is rounded down or up, whichever brings the words taken so far closer to the
    words wanted so far, so the error shrinks with the documents.
    """

    def __init__(self, most: int = MAX_COPIES):
        self.most, self.group, self.owed = most, None, 0.0

    def copies(self, group: tuple, size: int, rate: float) -> int:
        if group != self.group:
            self.group, self.owed = group, 0.0
        low = min(self.most, math.floor(rate + 1e-9))
        part = max(0.0, rate - low)
        up = low < self.most and part > 1e-9 and self.owed + part * size >= size / 2
        self.owed += (part - up) * size
        return low + up


def _mix(rows: DataFrame, weights: Mapping[int, float] | None) -> DataFrame:
    """``rows (id, source, size, spread, ...)`` with ``source_size, target, rate`` and ``copies``; further
    columns are carried along."""
    weights = weights or {0: 5.0, 1: 2.0, 2: 1.0}
    spark = rows.sparkSession
    counts = stored(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mix-sizes")
    per_source = {r["source"]: (r["words"], r["docs"]) for r in counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("words"), F.sum("n").alias("docs")).collect()}
    ranked = sorted(per_source, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ranked)}
    sizes = {s: per_source[s][0] for s in ranked}
    targets = fill_targets(sizes, weight, sum(sizes.values()))
    key = {s: i for i, s in enumerate(ranked)}
    numbered = F.broadcast(spark.createDataFrame([(i, s) for s, i in key.items()], "key int, source string"))
    duals = balance(counts.join(numbered, counts["source"].eqNullSafe(numbered["source"])).select("key", "size", "n"),
                    {key[s]: t for s, t in targets.items()})
    table = F.broadcast(spark.createDataFrame(  # a row per source
        [(i, s, sizes[s], targets[s], max(1, -(-per_source[s][1] // GROUP_ROWS)), *duals.get(i, (None, None)))
         for s, i in key.items()],
        "key int, source string, source_size long, target double, parts int, b double, unit double"))
    rate = F.exp(F.least(F.col("b") * F.col("size") / F.col("unit"), F.lit(math.log(MAX_COPIES))))
    rated = (rows.join(table, rows["source"].eqNullSafe(table["source"])).drop("source")
             .withColumn("rate", F.when(F.col("size") > 0, F.coalesce(rate, F.lit(0.0))).otherwise(0.0))
             .withColumn("part", F.pmod(F.col("spread"), F.col("parts")))
             .drop("b", "unit", "parts")
             .repartition("key", "part").sortWithinPartitions("key", "part", F.desc("size"), "id", "spread"))
    schema = rated.withColumn("copies", F.lit(0).cast("long")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rounding = Rounding()
        for batch in batches:
            key, part, size, rate = (batch.column(c).to_pylist() for c in ("key", "part", "size", "rate"))
            copies = [rounding.copies((k, p), n, r) for k, p, n, r in zip(key, part, size, rate)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(copies, pa.int64())], schema.names)

    return rated.mapInArrow(run, schema)


def _sized(docs: DataFrame, id_column: str, text_column: str, source_column: str, *more: Column) -> DataFrame:
    words = F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                       F.coalesce(words, F.lit(0)).cast("bigint").alias("size"),
                       F.xxhash64(id_column, text_column).alias("spread"), *more)


def mix(docs: DataFrame, weights: Mapping[int, float] | None = None, id_column: str = "doc_id",
        text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Choose how often to take every document so that sources share the words by weight.

    Sources are ranked by code point, null last; ``weights`` maps a rank's remainder to a
    weight, by default 5, 2, 1 in turn. Together the sources share as many words as ``docs``
    holds, none more than ``MAX_COPIES`` times its own.

    One row per input row: ``<id_column>, size`` (words of the text, 0 for null), ``source_size,
    target, rate`` and ``copies``. Documents without words get no copy. Reruns give equal
    results: ties are broken by id and text, and repeated rows are interchangeable. Only one row per
    source comes to the driver. Other columns are ignored.
    """
    rows = stored(_sized(docs, id_column, text_column, source_column), "mix-rows")
    return _mix(rows, weights).select(F.col("id").alias(id_column), "size", "source_size", "target", "rate", "copies")


def document_mix(documents: DataFrame) -> DataFrame:
    """The default mix of a documents table, with the words it takes of every document."""
    return mix(documents).select("doc_id", "size", "source_size", "target",
                                 (F.col("size") * F.col("copies")).alias("taken"), "rate", "copies")


def mixed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          source_column: str = "source") -> DataFrame:
    """``docs`` as the mix takes them: every row as often as its own copies say, all columns kept.

    Rows go through the mix whole, so they need no id, and columns may have any name.
    """
    rows = _sized(docs, id_column, text_column, source_column, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return (_mix(rows, None).where("copies > 0")
            .select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")).select("row.*"))
