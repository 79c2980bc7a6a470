"""URL filter: explicit host and path rules first, a small learned model for everything else.

The model is a logistic regression on hashed character n-grams of host and path, trained from
a small labelled URL table. Host and path n-grams are hashed apart, so a word can speak against
a host without speaking against a path.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featherlake.llm.toxicity import descend

GRAMS = (3, 4, 5)
BUCKETS = 1 << 18
UNWANTED = 0.1  # share of unwanted URLs to expect, as labelled tables hold far more of them
MAX_LABELS = 100_000  # labelled URLs the model is fitted on at most


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or null.

    A rule ``host/path`` fits its host and all subdomains where the path begins like its own.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def buckets(host: str, path: str) -> np.ndarray:
    """Hashed n-grams of a host and a path, each once."""
    texts = (f"h^{host}$", f"p{path}$")
    found = {zlib.crc32((t[0] + t[i:i + n]).encode()) % BUCKETS
             for t in texts for n in GRAMS for i in range(1, len(t) - n + 1)}
    return np.fromiter(found, np.int64, len(found))


def fit(hosts: list[str], paths: list[str], blocked: list[int]) -> tuple[np.ndarray, float]:
    """Weights by bucket and the bias. Labels of one kind only give a constant verdict.

    Only the n-grams that a URL has are held, a few bytes each, so memory grows with the length of
    the labelled URLs and not with the number of different n-grams.
    """
    if not blocked or min(blocked) == max(blocked):
        return np.zeros(BUCKETS), 30.0 if blocked and blocked[0] else -30.0
    held = [buckets(h, p).astype(np.int32) for h, p in zip(hosts, paths)]
    url = np.repeat(np.arange(len(held), dtype=np.int32), [len(own) for own in held])
    used, gram = np.unique(np.concatenate(held), return_inverse=True)
    gram, target = gram.astype(np.int32), np.array(blocked, float)
    share = target.mean()
    found, bias = descend(lambda w: np.bincount(url, w[gram], len(held)) + w[-1],
                          lambda v: np.r_[np.bincount(gram, v[url], len(used)), v.sum()],
                          len(used), target, np.where(target == 1, UNWANTED / share, (1 - UNWANTED) / (1 - share)),
                          penalty=0.1, steps=300)
    weights = np.zeros(BUCKETS)
    weights[used] = found
    return weights, bias


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]],
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Allow or block every URL.

    One row ``(<id_column>, host, path, rule, verdict, score)`` per input row; ``rule`` is the
    longest fitting one of ``rules`` (pairs of verdict and ``host/path``), else null; ``score`` is
    the model's probability that the URL is unwanted, which decides where no rule does. A null URL or one
    without ``://`` has an empty host and path. ``labelled`` has columns ``url`` and
    ``blocked`` (1 or 0); rows with a null in either are ignored, and at most ``MAX_LABELS`` are
    used. Repeated rows are kept; other columns are ignored.
    """
    known = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("blocked").cast("int"))
    table = known.orderBy(F.xxhash64("host", "path"), "host", "path", "blocked").limit(MAX_LABELS).toPandas()
    weights, bias = fit(table["host"].tolist(), table["path"].tolist(), table["blocked"].tolist())
    kind = pages.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [bias + weights[buckets(h, p)].sum() for h, p in
                    zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())]
            score = 1 / (1 + np.exp(-np.clip(np.array(sums, float), -50, 50)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "score"])

    parts = pages.select(F.col(id_column).alias("id"), host_of(F.col(url_column)).alias("host"),
                         path_of(F.col(url_column)).alias("path"))
    scored = parts.mapInArrow(run, f"id {kind}, host string, path string, score double")
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    return scored.withColumn("found", rule).select(
        F.col("id").alias(id_column), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"),
        "score")
