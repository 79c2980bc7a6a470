"""Keyed tables whose updates write only what changes.

An update adds a change set, the batch's rows, beside the whole table as one more generation
(``featherlake.sources.generations``), so it costs what the batch costs however large the table is.
Readers put the newest row of every key together: the change sets are small beside the table, which
is filtered where it lies. They see a generation once it is committed: the old table or the new.

Now and then sets are merged, so that readers open a few and not hundreds: with more than
``MAX_SETS`` of them, the newest are folded into one, together with every older one that is at most
twice as large as they are. A row is thus written again only when its set has grown by half, a number
of times that grows with the logarithm of the table's updates. The whole table takes part like any
set. Merging changes no row; a merge that is cut off leaves the sets it read in use.

Folders that were merged stay, for readers that are at work on them; ``replaced_paths`` lists those
that a clean-up may delete later.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlake.sources import fs, generations

MAX_SETS = 8
# Change sets up to this many bytes on disk have their keys broadcast to the table.
BROADCAST_BYTES = 16 << 20
MERGED = "merged="


@dataclass(frozen=True)
class _Set:
    first: int  # the oldest generation that the set covers; 0: it is the whole table
    last: int
    path: str


def _in_use(spark: SparkSession, root: str) -> list[_Set]:
    """The committed sets that together are the newest state, newest first."""
    found = [_Set(number if f"{number:08d}{generations.CHANGES}-" in path else 0, number, path)
             for number, path in generations.folders(spark, root)]
    for name in fs.list_dirs(spark, root):
        if name.startswith(MERGED):
            first, last = name[len(MERGED):].split("-")[:2]
            found.append(_Set(int(first), int(last), f"{root.rstrip('/')}/{name}"))
    chain: list[_Set] = []
    for part in sorted(found, key=lambda p: (-p.last, p.first)):
        if (not chain or part.last < chain[-1].first) and fs.exists(spark, f"{part.path}/_SUCCESS"):
            chain.append(part)
    return chain


def _newest(spark: SparkSession, sets: list[_Set], keys: Sequence[str], schema) -> DataFrame:
    """One row per key of ``sets`` (newest first), from the newest set that has the key."""
    frames = [spark.read.schema(schema).parquet(p.path) for p in sets]
    if len(frames) == 1:
        return frames[0]
    columns = frames[0].columns
    rows = reduce(DataFrame.unionByName, [f.withColumn("_set", F.lit(p.last)) for f, p in zip(frames, sets)])
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), "_set").alias("_row"))
    return best.select("_row.*")


def overlay(table: DataFrame, changes: DataFrame, keys: Sequence[str], small: bool = False) -> DataFrame:
    """``table`` with the rows of ``changes`` in place of those with the same keys (NULL equals
    NULL). The keys of ``small`` changes are broadcast, so the table stays where it is."""
    changed = changes.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    kept = table.join(F.broadcast(changed) if small else changed, same, "left_anti")
    return kept.select(*changes.columns).unionByName(changes)


def _merged(spark: SparkSession, sets: list[_Set], keys: Sequence[str], schema, base: DataFrame | None) -> DataFrame:
    """What ``sets`` (newest first) amount to, over ``base`` where none of them is a whole table."""
    changes = [p for p in sets if p.first > 0]
    if len(changes) < len(sets):
        base = spark.read.schema(schema).parquet(sets[-1].path)
    if not changes:
        return base
    newest = _newest(spark, changes, keys, schema)
    if base is None:
        return newest
    size = sum(fs.size(spark, p.path) for p in changes)
    return overlay(base, newest, keys, small=size <= BROADCAST_BYTES)


def read(spark: SparkSession, root: str, keys: Sequence[str], schema, base: DataFrame | None = None) -> DataFrame:
    """The table after its last committed update. ``base`` is the table before the first one, where
    it was not written to ``root``."""
    base = spark.createDataFrame([], schema) if base is None else base
    return _merged(spark, _in_use(spark, root), keys, schema, base)


def update(changes: DataFrame, root: str, keys: Sequence[str], applied: str | None = None,
           merging: bool = True) -> str:
    """Commit ``changes`` (one row per key) as the next update of the table at ``root``, and merge
    sets where they have become many. ``applied`` names the update, which is then written once only,
    as in ``generations.write_generation``. Without ``merging`` the sets stay as they are, for callers
    that bring many updates in a row and merge after the last."""
    path = generations.write_generation(changes, root, applied, changes=True)
    if merging:
        merge(changes.sparkSession, root, keys, changes.schema)
    return path


def merge(spark: SparkSession, root: str, keys: Sequence[str], schema, max_sets: int = MAX_SETS) -> str | None:
    """Fold the newest sets into one where more than ``max_sets`` are in use; returns its folder."""
    sets = _in_use(spark, root)
    if len(sets) <= max_sets:
        return None
    taken, size = 1, fs.size(spark, sets[0].path)
    while taken < len(sets) and (more := fs.size(spark, sets[taken].path)) <= 2 * size:
        taken, size = taken + 1, size + more
    taken = max(taken, len(sets) - max_sets + 1)  # small beside all others, the newest still join the next one
    first, last = sets[taken - 1].first, sets[0].last
    path = f"{root.rstrip('/')}/{MERGED}{first:08d}-{last:08d}-{uuid.uuid4().hex[:8]}"
    _merged(spark, sets[:taken], keys, schema, None).write.mode("errorifexists").parquet(path)
    return path


def replaced_paths(spark: SparkSession, root: str) -> list[str]:
    """Committed folders that new readers of ``root`` no longer open."""
    used = {p.path.rsplit("/", 1)[1] for p in _in_use(spark, root)}
    return [f"{root.rstrip('/')}/{name}" for name in fs.list_dirs(spark, root)
            if name.startswith((generations.PREFIX, MERGED)) and name not in used
            and fs.exists(spark, f"{root.rstrip('/')}/{name}/_SUCCESS")]
