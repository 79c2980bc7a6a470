"""Secret scanning with an incremental ledger of content-addressed texts.

Every version of every path is addressed by the SHA-256 of its text. The ledger remembers
which rule versions have read which content, so a run reads a text only where some rule has
not seen it yet: copies, moves, reverts and reruns cost nothing, and raising one rule's
version rereads texts for that rule alone. Findings are joined back to all paths that hold
the content. The ledger is an append-only Parquet folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlake.llm.batches import text_slices
from featherlake.session import new_work_dir
from featherlake.sources.fs import exists

Spans = list[tuple[int, int]]

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_WORD = re.compile("passw|secret|token|api_?key", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_JWT = re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")
_VENDOR = re.compile(r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}")
_KEY_BLOCK = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----.*?(?:-----END [A-Z ]*PRIVATE KEY-----|\Z)",
                        re.DOTALL)


def _assigned(text: str) -> Spans:
    """Assignments whose value has six characters or more; shorter ones still use up their text."""
    if not _ASSIGN_WORD.search(text):
        return []
    return [m.span() for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]


def _all(pattern: re.Pattern, mark: str = "") -> Callable[[str], Spans]:
    return lambda text: [m.span() for m in pattern.finditer(text)] if mark in text else []


# Rules by name, in the order in which spans that start together are listed: (version, finder).
RULES: dict[str, tuple[int, Callable[[str], Spans]]] = {
    "assign": (1, _assigned),
    "access": (1, _all(_ACCESS, "AKIA")),
    "hex": (1, _all(_HEX)),
    "jwt": (1, _all(_JWT, "eyJ")),
    "vendor": (1, _all(_VENDOR)),
    "private_key": (1, _all(_KEY_BLOCK, "PRIVATE KEY-----")),
}
SPANS = "array<struct<rule:string,start:int,end:int>>"
LEDGER_SCHEMA = f"blob binary, rules array<string>, spans {SPANS}"


def _current(rules: dict[str, tuple[int, Callable[[str], Spans]]]) -> dict[str, tuple]:
    return {f"{name}@{version}": (name, find) for name, (version, find) in rules.items()}


def address(text_column: str):
    """Column: the content address of a text, the SHA-256 of its UTF-8; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text_column), F.lit("")).cast("binary"), 256))


def update_ledger(versions: DataFrame, ledger: str, path_column: str = "path",
                  text_column: str = "text", rules: dict = RULES) -> None:
    """Read the contents of ``versions`` that a rule has not seen, and append them to ``ledger``."""
    spark, current = versions.sparkSession, _current(rules)
    texts = versions.select(
        F.xxhash64(path_column).alias("one"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        address(text_column).alias("blob"))
    everything = F.array(*[F.lit(k) for k in current])
    blobs = texts.groupBy("blob").agg(F.min("one").alias("one"))
    if exists(spark, ledger):
        seen = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
                .select("blob", F.explode("rules").alias("rule"))
                .groupBy("blob").agg(F.collect_set("rule").alias("seen")))
        blobs = blobs.join(seen, "blob", "left").select(
            "blob", "one", F.array_except(everything, F.coalesce(
                "seen", F.array().cast("array<string>"))).alias("rules")).where("size(rules) > 0")
    else:
        blobs = blobs.withColumn("rules", everything)
    # one copy of each content: that of the path with the least hash. Repeated rows may both
    # pass; their findings are equal and are read back as a set.
    unseen = texts.join(blobs, ["blob", "one"]).select("blob", "rules", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for part in text_slices(batches):
            found = [[{"rule": k, "start": a, "end": b} for k in wanted for a, b in current[k][1](text)]
                     for text, wanted in zip(part.column("text").to_pylist(), part.column("rules").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("blob"), part.column("rules"), pa.array(found, kind)], ["blob", "rules", "spans"])

    unseen.mapInArrow(run, LEDGER_SCHEMA).write.mode("append").parquet(ledger)


def read_findings(spark: SparkSession, ledger: str, rules: dict = RULES) -> DataFrame:
    """``(blob, spans)`` of every content in which the present rule versions found something."""
    current = _current(rules)
    order = F.create_map(*[F.lit(x) for i, k in enumerate(current) for x in (k, i)])
    names = F.create_map(*[F.lit(x) for k, (name, _) in current.items() for x in (k, name)])
    found = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where("size(spans) > 0")
             .select("blob", F.explode("spans").alias("s")).where(order[F.col("s.rule")].isNotNull())
             .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct(
                 F.col("s.start").alias("start"), order[F.col("s.rule")].alias("place"),
                 names[F.col("s.rule")].alias("rule"), F.col("s.end").alias("end")))).alias("found")))
    return found.select("blob", F.transform("found", lambda s: F.struct(
        s["rule"].alias("rule"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def scan_versions(versions: DataFrame, ledger: str, path_column: str = "path",
                  text_column: str = "text", rules: dict = RULES) -> DataFrame:
    """Find secrets in every version of every path, reading only content that is new to a rule.

    One row ``(<path_column>, blob, spans)`` per input row. ``spans`` lists ``(rule, start,
    end)`` in code points, end exclusive, by start and then in the order of ``rules``; it is
    empty, never null, for a clean text. A null text counts as empty. Repeated rows are kept,
    rows with a null path too; other columns are ignored. ``ledger`` is a folder that grows by
    one append a run; an absent folder is an empty ledger.
    """
    update_ledger(versions, ledger, path_column, text_column, rules)
    found = read_findings(versions.sparkSession, ledger, rules)
    return (versions.select(path_column, address(text_column).alias("blob")).join(found, "blob", "left")
            .select(path_column, "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")))


def redacted(docs: DataFrame, ledger: str, path_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``[SECRET]``; all rows and columns stay."""
    update_ledger(docs, ledger, path_column, text_column)
    found = read_findings(docs.sparkSession, ledger).select("blob", "spans")
    # the row travels whole, so its columns may have any name
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), address(text_column).alias("blob"))
    text = redact(F.col("row")[text_column], F.col("spans"))
    return rows.join(found, "blob", "left").select(*[
        text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns])


def redact(text, spans):
    """Column: ``text`` with every span replaced by ``[SECRET]``; overlapping spans become one."""
    start_state = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    folded = F.aggregate(
        spans, start_state,
        lambda acc, s: F.when(s["end"] <= acc["at"], acc).when(
            s["start"] < acc["at"], F.struct(acc["done"].alias("done"), s["end"].alias("at"))
        ).otherwise(F.struct(
            F.concat(acc["done"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]),
                     F.lit("[SECRET]")).alias("done"), s["end"].alias("at"))),
        lambda acc: F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, folded).otherwise(text)


def new_ledger(spark: SparkSession) -> str:
    """A fresh ledger folder under the shared work folder, for a first or one-off scan."""
    return new_work_dir(spark, "secret-ledger")


def document_secrets(documents: DataFrame, ledger: str) -> DataFrame:
    """Scan a documents table and digest each document's findings.

    Counts per basic kind, the SHA-256 of the basic spans written as ``kind:start:end`` and
    joined by commas, and all spans written the same way.
    """
    found = scan_versions(documents, ledger, "doc_id", "text")
    basic = F.filter("spans", lambda s: s["rule"].isin("assign", "access", "hex"))
    line = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["rule"] == kind)).cast("bigint")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(line(basic), 256).alias("base_sha256"),
                        line(F.col("spans")).alias("spans"))
