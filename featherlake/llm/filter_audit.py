"""How filters interact: what each removes, in every order in which they could be applied.

A document's failures form a mask with one bit per filter, so all that matters of a part of the
corpus is how many documents have each mask: at most ``2 ** filters`` counts, summed by Spark. From
them a decision diagram is built with one level per filter. Every node carries the documents below
it, and equal nodes are stored once. Along the path on which a document passes everything, the
branch that fails at a level is what that filter removes. Exchanging two neighbouring levels gives
the diagram of another order, and a chain of such swaps visits every order once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featherlake.llm.batches import stored, text_slices

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = re.compile(rb"[#$%&*|]")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
CONTINUATION = bytes(range(0x80, 0xC0))  # all but the first byte of a code point
TEXT_FILTERS = "ABCD"  # in the order of the mask's bits; repeated texts come after them
FILTERS = TEXT_FILTERS + "E"


def text_failures(text: bytes) -> int:
    """The mask of a text's failures: few words, few distinct words, many capitals, symbols."""
    found = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    points = len(text.translate(None, CONTINUATION))
    return ((len(found) < MIN_WORDS)
            | (100 * len(set(found)) < MIN_DISTINCT_PERCENT * len(found)) << 1
            | (100 * capitals > MAX_CAPITALS_PERCENT * points) << 2
            | (SYMBOLS.search(text) is not None) << 3)


class Diagram:
    """A decision diagram over failure masks whose nodes carry the weights of what they cover."""

    def __init__(self, counts: Mapping[int, tuple[int, ...]], levels: int):
        zero = (0,) * len(next(iter(counts.values())))
        self.weight: list[tuple[int, ...]] = []
        self.passed: list[int] = []
        self.failed: list[int] = []
        self._known: dict[object, int] = {}
        nodes = [self._add(counts.get(mask, zero), -1, -1) for mask in range(1 << levels)]
        while len(nodes) > 1:  # the highest bit becomes the lowest level
            half = len(nodes) // 2
            nodes = [self._node(a, b) for a, b in zip(nodes[:half], nodes[half:])]
        self.root = nodes[0]

    def _add(self, weight: tuple[int, ...], passed: int, failed: int) -> int:
        key = (weight, passed, failed)
        if key not in self._known:
            self._known[key] = len(self.weight)
            self.weight.append(weight)
            self.passed.append(passed)
            self.failed.append(failed)
        return self._known[key]

    def _node(self, passed: int, failed: int) -> int:
        return self._add(tuple(map(sum, zip(self.weight[passed], self.weight[failed]))), passed, failed)

    def swap(self, level: int) -> None:
        """Exchange ``level`` with the one below it."""
        def swapped(node: int, depth: int) -> int:
            p, f = self.passed[node], self.failed[node]
            if depth:
                return self._node(swapped(p, depth - 1), swapped(f, depth - 1))
            return self._node(self._node(self.passed[p], self.passed[f]), self._node(self.failed[p], self.failed[f]))

        self.root = swapped(self.root, level)

    def steps(self) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
        """What each level keeps and removes of the documents that passed all levels above."""
        node = self.root
        while self.passed[node] >= 0:
            yield self.weight[self.passed[node]], self.weight[self.failed[node]]
            node = self.passed[node]


def neighbour_swaps(n: int) -> list[int]:
    """Positions whose exchange with the next one, in turn, visits every order of ``n`` items once."""
    if n < 2:
        return []
    swaps: list[int] = []
    for turn, inner in enumerate([*neighbour_swaps(n - 1), None]):
        # the last item travels through the others and back, between the swaps of those
        swaps += range(n - 1) if turn % 2 else range(n - 2, -1, -1)
        if inner is not None:
            swaps.append(inner if turn % 2 else inner + 1)
    return swaps


def audit_orders(counts: Mapping[int, tuple[int, ...]], filters: str) -> list[tuple]:
    """``(order, step, kept, removed, redundant, unique_fails, lost..., shapley)`` of every order.

    ``counts`` gives per mask the documents and how many of them would be a loss of each kind.
    """
    diagram, order, runs = Diagram(counts, len(filters)), list(filters), []
    runs.append(("".join(order), list(diagram.steps())))
    for at in neighbour_swaps(len(filters)):
        diagram.swap(at)
        order[at], order[at + 1] = order[at + 1], order[at]
        runs.append(("".join(order), list(diagram.steps())))
    fails, alone, shapley = {}, {}, dict.fromkeys(filters, 0)
    for name, steps in runs:
        fails[name[0]] = steps[0][1][0]  # first of all, a filter removes whatever fails it
        alone[name[-1]] = steps[-1][1][0]  # last of all, only what no other filter removes
        for letter, (_, removed) in zip(name, steps):
            shapley[letter] += removed[0]
    return [(name, step, kept[0], removed[0], fails[letter] - removed[0], alone[letter], *removed[1:], shapley[letter])
            for name, steps in sorted(runs) for step, (letter, (kept, removed)) in enumerate(zip(name, steps), 1)]


def audit(masks: DataFrame, filters: str, losses: Sequence[str]) -> DataFrame:
    """One row per part, order of the filters and step, from ``masks (part, mask, <losses>)``.

    Bit i of ``mask`` says that filter i fails; ``losses`` are columns of 0 and 1 marking documents
    whose removal is a loss, reported as ``<loss>_lost``. ``redundant`` counts documents that fail
    the step's filter but were removed before, ``unique_fails`` those that fail no other filter, and
    ``shapley`` is what the filter removes, summed over all orders. The orders of n filters are n!, so
    this is meant for up to seven.
    """
    counts = masks.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("docs"), *[F.sum(c).cast("long").alias(c) for c in losses])
    packed = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", *losses)).alias("counts"))
    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
             *[f"{c}_lost" for c in losses], "shapley"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = {c["mask"]: (c["docs"], *[c[k] for k in losses]) for c in row["counts"]}
                report = list(zip(*audit_orders(found, filters)))
                columns = [pa.array([row["part"]] * len(report[0])), pa.array(report[0]), pa.array(report[1], pa.int32()),
                           *[pa.array(c, pa.int64()) for c in report[2:]]]
                yield pa.RecordBatch.from_arrays(columns, names)

    return packed.mapInArrow(run, ", ".join(
        f"{n} {'string' if i < 2 else 'int' if i == 2 else 'long'}" for i, n in enumerate(names)))


def document_failures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      part_column: str = "lang") -> DataFrame:
    """``(id, part, mask)`` of every row of ``docs``: the text filters, then repeated texts.

    A null text counts as empty and a null part as ''. A text is repeated if a smaller id has the same
    one; a row without an id neither repeats others nor is repeated. A repeated row counts each time.
    Texts may be of any length. Other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = [t or b"" for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("part"), pa.array(map(text_failures, texts), pa.int32()),
                 pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts], pa.binary())],
                ["id", "part", "mask", "content"])

    rows = stored(docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        F.col(text_column).cast("binary").alias("text")).mapInArrow(
            run, f"id {kind}, part string, mask int, content binary"), "failures")
    # the first of each text is looked up by its id, so copies by the thousand do not meet anywhere
    named = rows.where(F.col("id").isNotNull())
    first = named.groupBy("content").agg(F.min("id").alias("id")).withColumn("first", F.lit(0))
    repeated = F.shiftleft(F.coalesce("first", F.lit(1)), len(TEXT_FILTERS))
    return named.join(first, ["id", "content"], "left").select(
        "id", "part", F.col("mask").bitwiseOR(repeated).alias("mask")).unionByName(
        rows.where(F.col("id").isNull()).select("id", "part", "mask"))


def audit_documents(docs: DataFrame, labels: DataFrame, losses: Mapping[str, Column], id_column: str = "doc_id",
                    text_column: str = "text", part_column: str = "lang") -> DataFrame:
    """The audit of ``docs`` per value of ``part_column``; ``losses`` are conditions over ``labels``
    (joined by id) that mark documents whose removal is a loss. Documents without labels are none."""
    marked = labels.groupBy(F.col(id_column).alias("id")).agg(
        *[F.max(F.coalesce(c, F.lit(False)).cast("int")).alias(n) for n, c in losses.items()])
    failures = document_failures(docs, id_column, text_column, part_column)
    unnamed = failures.where(F.col("id").isNull())  # they have no labels and would meet in one task
    joined = failures.where(F.col("id").isNotNull()).join(marked, "id", "left").unionByName(
        unnamed, allowMissingColumns=True)
    return audit(joined.select("part", "mask", *[F.coalesce(n, F.lit(0)).alias(n) for n in losses]),
                 FILTERS, list(losses))
