"""Rebuild conversations from messages that quote each other.

Replies often carry what they answer as lines marked ``>``, nested once per level. A message's
quotation, with one level of marks removed, repeats the message it answers: all of it, its own
words with or without what they answer, or one of its paragraphs. Those passages are normalised
and hashed, each hash is looked up among earlier messages, and the links give each message its
place: the conversation it belongs to and how many replies lead to it. The quotations themselves
are dropped from the text.

Passages and lookups are sorted together, so the nearest earlier message is the last one before a
lookup. The order is cut anywhere, also within a passage that very many messages share; each part
hands its last message on to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
import xxhash

from featherlake.llm.batches import stored, text_slices

MARKS = re.compile(r"^(?:[ \t]*>)+")
INTRODUCTION = re.compile(r"^.{0,200}\b(?:wrote|schrieb|escribió|a écrit)\s*:\s*$", re.IGNORECASE)


def levels(text: str) -> list[tuple[int, str]]:
    """Every line with its quote level, the marks removed."""
    found = []
    for line in text.split("\n"):
        marks = MARKS.match(line)
        found.append((marks.group().count(">"), line[marks.end():].removeprefix(" ")) if marks else (0, line))
    return found


def passage_hash(lines: list[tuple[int, str]]) -> int | None:
    """Hash of lines with their levels; blanks, case and empty lines do not count."""
    words = [f"{level} {' '.join(line.lower().split())}" for level, line in lines if line.strip()]
    return xxhash.xxh64_intdigest("\n".join(words)) - (1 << 63) if words else None


def paragraphs(lines: list[tuple[int, str]]) -> list[list[tuple[int, str]]]:
    """Runs of lines of level 0 between blank lines."""
    found: list[list[tuple[int, str]]] = [[]]
    for level, line in lines:
        if level == 0 and line.strip():
            found[-1].append((level, line))
        elif found[-1]:
            found.append([])
    return [p for p in found if p]


def parse(text: str) -> tuple[str, list[int], list[int]]:
    """A message's own words, the passages it offers to be quoted and those it quotes.

    Both lists run from the most to the least telling: the whole message with its own
    quotations, its own words with one level of quotation (mail programs cut off deeper ones),
    its own words alone, then single paragraphs.
    """
    lines = levels(text)
    own = [(0, line) for level, line in lines if level == 0]
    while own and not own[-1][1].strip():
        own.pop()
    own = [pair for i, pair in enumerate(own)
           if not (INTRODUCTION.match(pair[1]) and any(level for level, _ in lines))]
    quoted = [(level - 1, line) for level, line in lines if level > 0]
    told = lambda whole: list(dict.fromkeys(
        h for part in (whole, *([x for x in whole if x[0] <= most] for most in (1, 0)), *paragraphs(whole))
        if (h := passage_hash(part)) is not None))
    plain = [x for x in lines if x[0] > 0 or x in own]
    return "\n".join(line for _, line in own).strip("\n"), told(plain), told(quoted)


def nearest_earlier(offered: DataFrame, quoted: DataFrame) -> DataFrame:
    """``(id, place, answers)``: for each of ``quoted (passage, id, place)`` the largest smaller id
    in ``offered (passage, id)`` with that passage; rows without one are left out."""
    kind = offered.schema["id"].dataType.simpleString()
    order = ["passage", "id", F.col("place").asc_nulls_last()]  # a message does not answer itself
    rows = offered.select("passage", "id", F.lit(None).cast("int").alias("place")).unionByName(quoted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, head, offer = TaskContext.get().partitionId(), None, None
        result = lambda *columns: pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(columns[0]), part, np.int32)), *columns], ["part", "passage", "id", "place", "answers"])
        for batch in batches:
            if not batch.num_rows:
                continue
            head = batch["passage"][0].as_py() if head is None else head
            if offer:
                batch = pa.concat_batches([offer, batch])
            passage, at = batch["passage"].to_numpy(), np.arange(batch.num_rows)
            asks = batch["place"].is_valid().to_numpy(zero_copy_only=False)
            last = np.maximum.accumulate(np.where(asks, -1, at))
            known = (last >= 0) & (passage[last] == passage)
            # only the part's first passage can have been offered in an earlier part
            kept = np.flatnonzero(asks & (known | (passage == head)))
            yield result(*(batch[c].take(pa.array(kept)) for c in ("passage", "id", "place")),
                         batch["id"].take(pa.array(last[kept], mask=~known[kept])))
            offer = batch.slice(last[-1], 1) if last[-1] >= 0 else None
        if offer:
            yield result(offer["passage"], pa.nulls(1, offer["id"].type), offer["place"], offer["id"])

    found = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        run, f"part int, passage long, id {kind}, place int, answers {kind}"), "nearest-messages")
    # one row per part: its last offer, which holds up to the next part that has one
    handed = found.where("place IS NULL").select(
        F.col("passage").alias("of"), F.col("answers").alias("handed"), F.col("part").alias("since"),
        F.lead("part").over(Window.orderBy("part")).alias("until"))
    late = found.where("place IS NOT NULL AND answers IS NULL").join(
        F.broadcast(handed), F.expr("passage = of AND part > since AND (until IS NULL OR part <= until)"))
    return found.where("place IS NOT NULL AND answers IS NOT NULL").select("id", "place", "answers").unionByName(
        late.select("id", "place", F.col("handed").alias("answers")))


def conversations(messages: DataFrame, id_column: str = "message_id",
                  text_column: str = "text") -> DataFrame:
    """Place every message in the conversation that its quotations show.

    One row per input row: ``<id_column>``; ``conversation``, the id of the first message;
    ``depth``, the number of replies up to this one, so that sorting by ``depth`` and id puts
    each message after the one it answers; ``answers``, that message's id or null; and
    ``text`` without quotations. Only messages with smaller ids can be answered; where several
    said the quoted passage, the one with the largest of these ids counts. Null texts count as empty,
    messages without quotations or with unknown ones start a conversation, and rows without an
    id stand alone. Rows that repeat an id share its place. Other columns are ignored.
    """
    kind = messages.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            parsed = [parse(t or "") for t in part.column("text").to_pylist()]
            own, offered, quoted = zip(*parsed) if parsed else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(own, pa.string()), pa.array(offered, pa.list_(pa.int64())),
                 pa.array(quoted, pa.list_(pa.int64()))], ["id", "text", "offered", "quoted"])

    parsed = stored(messages.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"id {kind}, text string, offered array<long>, quoted array<long>"), "parsed-messages")
    named = parsed.where("id IS NOT NULL")
    links = (nearest_earlier(named.select("id", F.explode("offered").alias("passage")),
                             named.select("id", F.posexplode("quoted").alias("place", "passage")))
             .groupBy("id").agg(F.min_by("answers", F.struct("place", "answers")).alias("answers")))
    # each round doubles the distance at which a message knows its ancestor
    state = stored(links.select("id", "answers", F.col("answers").alias("ancestor"),
                                F.lit(1).cast("long").alias("depth")), "reply-paths")
    while True:
        above = state.select(F.col("id").alias("ancestor"), F.col("ancestor").alias("next"),
                             F.col("depth").alias("more"))
        state = stored(state.join(above, "ancestor", "left").select(
            "id", "answers", F.coalesce("next", "ancestor").alias("ancestor"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moved")), "reply-paths")
        if not state.where("moved").limit(1).count():
            break
        state = state.drop("moved")
    return parsed.join(state, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("ancestor", "id").alias("conversation"),
        F.coalesce("depth", F.lit(0)).alias("depth"), "answers", "text")
