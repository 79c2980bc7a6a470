"""SimHash near-duplicates through a segment-popcount embedding.

A fingerprint's 64 bits form 32 segments of two. The counts of set bits per segment are a
point in a 32-dimensional grid, and the Manhattan distance of two such points never exceeds
the number of bits in which the fingerprints differ. Two fingerprints within ``max_bits``
therefore agree in all counts of at least ``SHARED`` of ``max_bits + SHARED`` bands of
segments: those counts name the grid cells in which candidates meet. Inside a cell the
Manhattan bound is tested first and the exact bit distance last.

Equal fingerprints are reduced to one row before any cell is built, and a cell passes on a
spanning forest of its links, never all its pairs, so groups of thousands of copies cost a
row each. Cells above ``CELL_ROWS`` fingerprints are compared block against block in separate
tasks; nothing is capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featherlake.llm.batches import lowered_words, stored, text_slices
from featherlake.llm.components import components

SHARED = 4  # bands that two linked fingerprints share for certain
CELL_ROWS = 8192  # fingerprints compared with each other in one task
SEED = 42


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Bits set in more than half of the hashed word shingles; 0 for a text without words."""
    words = lowered_words(text)
    if not words:
        return 0
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    width = min(shingle_words, len(words))
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - width + 1].tolist(), (ends[width - 1:] - 1).tolist())
    hashes = np.array([digest(line[a:b], SEED) for a, b in spans], dtype="<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at:at + 65536].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_column: str, text_column: str,
                      shingle_words: int) -> DataFrame:
    """``(id, fp)``: the signed 64-bit fingerprint of every text; a null text counts as empty."""
    kind = docs.schema[id_column].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            prints = [fingerprint(t, shingle_words) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.array(prints, np.uint64).view(np.int64))],
                ["id", "fp"])

    return docs.select(F.col(id_column).alias("id"),
                       F.col(text_column).cast("binary").alias("text")
                       ).mapInArrow(run, f"id {kind.simpleString()}, fp long")


def segment_counts(fp: Column) -> Column:
    """The set bits of each two-bit segment in unary (0, 1, 3), packed like the fingerprint.

    In unary, the Manhattan distance of two points is the number of differing bits.
    """
    low = F.lit(0x5555555555555555)
    high = F.shiftrightunsigned(fp, 1)
    return fp.bitwiseOR(high).bitwiseAND(low).bitwiseOR(
        F.shiftleft(fp.bitwiseAND(high).bitwiseAND(low), 1))


def band_masks(max_bits: int) -> list[int]:
    """Signed masks of the segments in every choice of ``SHARED`` bands."""
    bands = np.array_split(np.arange(32), max_bits + SHARED)
    masks = [sum(3 << (2 * int(s)) for s in band) for band in bands]
    chosen = [sum(c) for c in combinations(masks, SHARED)]
    return [m - (1 << 64) if m >> 63 else m for m in chosen]


def _join_near(root: np.ndarray, fp: np.ndarray, counts: np.ndarray, ends: np.ndarray,
               max_bits: int) -> None:
    """Merge in ``root`` the rows of each cell that are linked; ``ends``: each row's cell end.

    Rows of a cell come in the order of their set bits, so each is compared only up to the first row
    with over ``max_bits`` more.
    """
    step, rows, ones = 1, np.arange(len(fp)), np.bitwise_count(fp).astype(np.int64)
    while len(rows := rows[rows + step < ends[rows]]):
        if not len(rows := rows[ones[rows + step] - ones[rows] <= max_bits]):
            break
        a = rows[root[rows] != root[rows + step]]
        a = a[np.bitwise_count(counts[a] ^ counts[a + step]) <= max_bits]
        a = a[np.bitwise_count(fp[a] ^ fp[a + step]) <= max_bits]
        while len(a := a[root[a] != root[a + step]]):
            x, y = root[a], root[a + step]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(root, deeper := root[root]):
                root[:] = deeper
        step += 1


def cell_links(table: pa.Table, max_bits: int) -> pa.RecordBatch:
    """A spanning forest ``(a, b)`` of the links inside every cell of sorted rows."""
    cell, block = (table.column(c).to_numpy() for c in ("cell", "block"))
    fp = table.column("fp").to_numpy().view(np.uint64)
    counts = table.column("counts").to_numpy().view(np.uint64)
    new = np.flatnonzero((cell[1:] != cell[:-1]) | (block[1:] != block[:-1])) + 1
    bounds = np.concatenate([[0], new, [len(fp)]])
    sizes = np.diff(bounds)
    root = np.arange(len(fp))
    small = np.repeat(sizes <= 64, sizes)
    ends = np.where(small, np.repeat(bounds[1:], sizes), 0)
    _join_near(root, fp, counts, ends, max_bits)
    for lo, hi in zip(bounds[:-1][sizes > 64], bounds[1:][sizes > 64]):
        own = np.arange(hi - lo)
        _join_near(own, fp[lo:hi], counts[lo:hi], np.full(hi - lo, hi - lo), max_bits)
        root[lo:hi] = own + lo
    linked, ids = np.flatnonzero(root != np.arange(len(fp))), table.column("id").combine_chunks()
    return pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(root[linked]))],
                                      ["a", "b"])


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``prints (id, fp)`` within ``max_bits`` of each other.

    ``fp`` must not repeat. The links of a cell are reduced to a spanning forest, which keeps
    every connection.
    """
    kind = prints.schema["id"].dataType.simpleString()
    masks = F.array(*[F.lit(m) for m in band_masks(max_bits)])
    # each row becomes one per cell, so even a small table is spread first; a fixed number stays
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = (prints.repartition(tasks, "fp").withColumn("counts", segment_counts(F.col("fp")))
             .select("id", "fp", "counts", F.posexplode(masks).alias("choice", "mask"))
             .withColumn("cell", F.xxhash64("choice", F.col("counts").bitwiseAND(F.col("mask"))))
             .drop("choice", "mask"))
    shared = cells.groupBy("cell").agg(F.count("fp").alias("n")).where("n > 1")
    # a cell of more than CELL_ROWS rows: m parts, each pair of parts compared in its own block
    parts = F.ceil(F.col("n") / (CELL_ROWS // 2)).cast("int")
    one = F.pmod(F.xxhash64("fp"), parts).cast("int")
    with_each = F.transform(F.sequence(F.lit(0), parts - 1),
                            lambda other: F.least(one, other) * parts + F.greatest(one, other))
    # cells hold many times the rows of the small table they come from, which the planner cannot tell:
    # without the hint it would send them all to the driver for a broadcast
    blocks = (cells.hint("merge").join(shared, "cell")
              .withColumn("block", F.explode(F.when(F.col("n") <= CELL_ROWS, F.array(F.lit(0)))
                                             .otherwise(with_each)))
              .select("cell", "block", "id", "fp", "counts")
              .repartition("cell", "block").sortWithinPartitions("cell", "block", F.bit_count("fp"), "fp"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cell, block = (batch.column(c).to_numpy() for c in ("cell", "block"))
            last = int(np.flatnonzero((cell != cell[-1]) | (block != block[-1]))[-1:].sum()
                       + ((cell[0], block[0]) != (cell[-1], block[-1])))
            if last or held and (held[-1]["cell"][-1], held[-1]["block"][-1]) != (batch["cell"][0], batch["block"][0]):
                yield cell_links(pa.Table.from_batches([*held, batch.slice(0, last)]), max_bits)
                held = []
            held.append(batch.slice(last))
        if held:
            yield cell_links(pa.Table.from_batches(held), max_bits)

    return blocks.mapInArrow(run, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group texts whose SimHash fingerprints are linked through steps of ``max_bits`` or fewer.

    One row ``(<id_column>, fingerprint, component_id)`` per input row: the fingerprint as 16
    lowercase hex digits and the smallest id of the row's group, its own included. Null, empty
    and blank texts have fingerprint zero and are linked like any other. A repeated row is kept
    as often as it occurs; an empty table gives an empty result. Rows without an id take part,
    and their component_id is null only if no row of their group has an id. Other columns of
    ``docs`` are ignored.
    """
    prints = stored(with_fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    # one row per fingerprint; the fingerprint itself is the node
    distinct = prints.groupBy("fp").agg(F.min("id").alias("least"))
    groups = components(near_links(distinct.select(F.col("fp").alias("id"), "fp"), max_bits))
    # fingerprints take little room in files, so the planner would send them all to the driver for a
    # broadcast; they are merged where they lie
    named = distinct.hint("merge").join(groups, distinct["fp"] == groups["node"], "left").select(
        "fp", F.coalesce("component", "fp").alias("component"), "least")
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.hint("merge").join(smallest, "component").select("fp", "component_id")
    return prints.hint("merge").join(named, "fp").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id")


def one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that of the smallest id.

    Rows without an id stay only where no row of their group has one. Rows are told apart by id
    and text, so different texts without an id, or with the same one, each count for their group.
    """
    content = F.md5(F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")))
    row = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), content.alias("content"))
    groups = near_duplicates(docs.select(row.alias("row"), F.col(text_column).alias("text")), "row", "text",
                             shingle_words, max_bits)
    kept = groups.select(F.col("component_id.id").alias("kept"), F.col("component_id.content").alias("same")).distinct()
    # the row travels whole, so its columns may have any name
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(id_column).alias("id"), content.alias("content"))
    return (rows.join(kept, F.col("id").eqNullSafe(F.col("kept")) & (F.col("content") == F.col("same")), "left_semi")
            .dropDuplicates(["id", "content"]).select("row.*"))
