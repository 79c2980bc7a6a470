"""Context-tree weighting: the code length of texts under a byte model of a corpus.

Every next byte is eight binary decisions. For each decision and each context of 0 to
``DEPTH`` preceding bytes, a Krichevsky-Trofimov estimate predicts the next bit from the bits
that followed that context in the training texts. Context-tree weighting mixes the estimates
of all depths: a context's weight compares how well it explains its bits with how well its
longer contexts do.

Counts are kept per run of ``DEPTH + 1`` bytes, in Spark, and so is the finished model, a log
probability for each run that occurs in any text. Subtrees that share the two nearest context
bytes are computed apart; only their summaries (at most 65,536 contexts of 255 decisions) meet
on the driver. To score, tasks carry the most frequent runs and words, at most ``CARRIED`` of
each; all rarer ones are looked up by a join. Nothing is pruned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
import xxhash

from featherlake.llm.batches import lowered_words, stored, text_slices

DEPTH = 5  # context bytes; a run of DEPTH + 1 bytes fits a long
CARRIED = 1 << 20  # runs, and words, that travel with a scoring task
HELD_RUNS = 3_000_000  # runs a counting task holds before it passes them on
TREE_ROWS = 500_000  # runs weighed at once, more where one tree has more
START, END = b"\n" * DEPTH, b"\n"  # no word contains these


def runs_of(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The runs of all texts' bytes, nearest context byte first, and how many each text has."""
    lines = [START + b" ".join(words) + END for words in texts]
    data = np.frombuffer(b"".join(lines), np.uint8).astype(np.int64)
    size = len(data) - DEPTH
    runs = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        runs |= data[DEPTH - back:DEPTH - back + size] << (8 * (DEPTH + 1 - back))
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    own = np.ones(len(data), bool)  # the bytes in front of each text are context only
    own[(np.cumsum(lengths) - lengths)[:, None] + np.arange(DEPTH)] = False
    return runs[own[DEPTH:]], lengths - DEPTH


def word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def corpus_counts(texts: DataFrame) -> DataFrame:
    """``(kind, key, n)``: how often words (kind 0) and byte runs (kind 1) occur in training texts.

    Runs that only other texts hold are listed with no occurrence. A key may come once from
    every task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        runs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def passed_on() -> pa.RecordBatch:
            hashes = np.fromiter(map(word_hash, words), np.int64, len(words))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array([0, 1], np.int32), [len(hashes), len(runs)])),
                 pa.array(np.r_[hashes, runs]),
                 pa.array(np.r_[np.fromiter(words.values(), np.int64, len(words)), counts])],
                ["kind", "key", "n"])

        for part in text_slices(batches):
            train = part.column("train").to_pylist()
            split = [lowered_words(t) for t in part.column("text").to_pylist()]
            words.update(chain.from_iterable(w for w, t in zip(split, train) if t))
            for kind in (True, False):
                chosen = [w for w, t in zip(split, train) if t is kind]
                if chosen:
                    new, n = np.unique(runs_of(chosen)[0], return_counts=True)
                    runs, counts = summed(np.r_[runs, new], np.r_[counts, n * kind])
            if len(runs) + len(words) > HELD_RUNS:
                yield passed_on()
                words.clear()
                runs, counts = runs[:0], counts[:0]
        yield passed_on()

    return texts.select("text", "train").mapInArrow(run, "kind int, key long, n long")


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after seven steps up, for x > 0."""
    shift = np.ones_like(x)
    for k in range(7):
        shift *= x + k
    y = x + 7
    return ((y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3)
            - np.log(shift))


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of that many zeros and ones."""
    return (log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0)
            - np.log(np.pi))


def weigh(zeros, ones, below) -> tuple[np.ndarray, np.ndarray]:
    """A context's weighted log probability and its own share in the mixture."""
    own = np.log(0.5) + log_kt(zeros, ones)
    total = np.logaddexp(own, np.log(0.5) + below)
    return total, np.exp(own - total)


def subtree(runs: np.ndarray, counts: np.ndarray, top: int = 2) -> tuple[np.ndarray, pd.DataFrame]:
    """Weigh all contexts of ``top`` or more bytes.

    Returns, for each run and each of its eight bits, the mixed probability of that bit, and
    a summary of every decision in the contexts of ``top`` bytes.
    """
    context, byte, counts = runs >> 8, runs & 255, counts.astype(float)
    chances, summaries = np.empty((len(runs), 8)), []
    for bit in range(8):
        prefix = (1 << bit) | (byte >> (8 - bit))
        one = (byte >> (7 - bit)) & 1
        key, place = np.unique(context << 8 | prefix, return_inverse=True)
        zeros = np.bincount(place, counts * (1 - one), len(key))
        ones = np.bincount(place, counts * one, len(key))
        total, levels = log_kt(zeros, ones), [(place, zeros, ones, None)]
        for _ in range(DEPTH - top):
            key, up = np.unique((key >> 16) << 8 | (key & 255), return_inverse=True)
            zeros, ones = (np.bincount(up, n, len(key)) for n in (zeros, ones))
            place = up[place]
            total, share = weigh(zeros, ones, np.bincount(up, total, len(key)))
            levels.append((place, zeros, ones, share))
        summaries.append(pd.DataFrame({"context": key >> 8, "decision": key & 255, "zeros": zeros,
                                       "ones": ones, "total": total}))
        chance = 0.0
        for place, zeros, ones, share in levels:
            seen = np.where(one == 1, ones[place], zeros[place])
            here = (seen + 0.5) / (zeros[place] + ones[place] + 1)
            chance = here if share is None else share[place] * here + (1 - share[place]) * chance
        chances[:, bit] = chance
    return chances, pd.concat(summaries)


def crown(summary: pd.DataFrame) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Zeros, ones and share of the contexts of one byte and of none, by context and decision."""
    found = []
    for size in (256, 1):
        context = summary["context"].to_numpy() >> 8 if size == 256 else summary["context"].to_numpy() * 0
        place = context * 256 + summary["decision"].to_numpy()
        zeros, ones, below = (np.bincount(place, summary[c], size * 256) for c in ("zeros", "ones", "total"))
        total, share = weigh(zeros, ones, below)
        found.append((zeros, ones, share))
        at = np.unique(place)
        summary = pd.DataFrame({"context": at >> 8, "decision": at & 255, "zeros": zeros[at],
                                "ones": ones[at], "total": total[at]})
    return found


def finish(runs: np.ndarray, chances: np.ndarray, upper: list) -> np.ndarray:
    """Log10 probability of every run's last byte, with the shortest contexts mixed in."""
    byte, result = runs & 255, np.zeros(len(runs))
    for bit in range(8):
        prefix, one, chance = (1 << bit) | (byte >> (8 - bit)), (byte >> (7 - bit)) & 1, chances[:, bit]
        for (zeros, ones, share), context in zip(upper, ((runs >> (8 * DEPTH)) & 255, 0)):
            at = context * 256 + prefix
            here = (np.where(one == 1, ones[at], zeros[at]) + 0.5) / (zeros[at] + ones[at] + 1)
            chance = share[at] * here + (1 - share[at]) * chance
        result += np.log10(chance)
    return result


def run_model(runs: DataFrame) -> DataFrame:
    """``(key, n, value)``: the log10 probability of the last byte of every run in ``(key, n)``."""
    def whole_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows in large groups that never part a tree."""
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            keys, counts = np.r_[keys, batch.column("key").to_numpy()], np.r_[counts, batch.column("n").to_numpy()]
            if len(keys) > TREE_ROWS:
                last = int(np.searchsorted(keys, keys[-1] >> (8 * (DEPTH - 1)) << (8 * (DEPTH - 1))))
                if last:
                    yield keys[:last], counts[:last]
                    keys, counts = keys[last:], counts[last:]
        if len(keys):
            yield keys, counts

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in whole_trees(batches):
            yield pa.RecordBatch.from_pandas(subtree(keys, counts)[1], preserve_index=False)

    parts = runs.repartition(F.shiftright("key", 8 * (DEPTH - 1))).sortWithinPartitions("key")
    summary = parts.mapInArrow(
        summarize, "context long, decision long, zeros double, ones double, total double")
    upper = crown(summary.orderBy("context", "decision").toPandas())

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in whole_trees(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(counts), pa.array(finish(keys, subtree(keys, counts)[0], upper))],
                ["key", "n", "value"])

    return parts.mapInArrow(value, "key long, n long, value double")


def most_frequent(table: DataFrame, value: str, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of the rows with the highest ``n``, at most ``limit``, cut between counts."""
    steps = table.groupBy("n").count().orderBy(F.desc("n")).limit(limit).toPandas()
    fits = steps["n"][steps["count"].cumsum() <= limit]
    if fits.empty:
        return np.zeros(0, np.int64), np.zeros(0)
    found = table.where(F.col("n") >= int(fits.min())).select("key", F.col(value).cast("double").alias("v")).toArrow()
    return found.column("key").to_numpy(), found.column("v").to_numpy()


def score_texts(docs: DataFrame, train, id_column: str = "doc_id", text_column: str = "text",
                carried: int = CARRIED) -> DataFrame:
    """Learn from the rows where ``train`` holds and score all rows, their whole texts.

    One row ``(<id_column>, train, n_tokens, n_known, train_tokens, base_score, score, n_bytes,
    bits_per_byte)`` per input row. Texts are compared in lower case (A-Z) and as words, one
    blank between them, and a final end. ``score`` is the text's log10 probability under the
    byte model; ``base_score`` is that of its words and end under add-one word frequencies,
    ``n_known`` how many of them occur in training texts. Null, empty and blank texts consist
    of an end. Without training rows every bit has an even chance. Repeated rows are kept and
    other columns ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"),
                        F.coalesce(train, F.lit(False)).alias("train"))
    counts = stored(corpus_counts(texts).groupBy("kind", "key").agg(F.sum("n").alias("n")), "corpus-counts")
    words = counts.where("kind = 0").select("key", "n")
    runs = stored(run_model(counts.where("kind = 1").select("key", "n")), "run-model")
    ends = texts.where("train").count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    word_keys, word_counts = most_frequent(words, "n", carried)
    run_keys, run_values = most_frequent(runs, "value", carried)
    floor = np.log10(total + distinct + 1)
    kind = texts.schema["id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_index, word_index = pd.Index(run_keys), pd.Index(word_keys)
        known: dict[bytes, int] = {}
        hashes, seen = np.zeros(0, np.int64), np.zeros(0)  # of the known words; seen < 0: look up

        for part in text_slices(batches):
            split = [lowered_words(t) for t in part.column("text").to_pylist()]
            if len(known) > carried:
                known, hashes, seen = {}, hashes[:0], seen[:0]
            before = len(known)
            rows = np.fromiter((known.setdefault(w, len(known)) for w in chain.from_iterable(split)), np.int64)
            if len(known) > before:
                new = np.array([word_hash(w) for w in list(known)[before:]], np.int64)
                at = word_index.get_indexer(new)
                count = np.where(at >= 0, word_counts[at], -1.0) if len(word_counts) else np.full(len(new), -1.0)
                hashes, seen = np.r_[hashes, new], np.r_[seen, count]
            sizes = np.fromiter(map(len, split), np.int64, len(split))
            doc = np.repeat(np.arange(len(split)), sizes)
            count = seen[rows]
            keys, lengths = runs_of(split)
            at = run_index.get_indexer(keys)
            value = np.where(at >= 0, run_values[at], 0.0) if len(run_values) else np.zeros(len(keys))
            begin = np.cumsum(lengths) - lengths
            rare_words, rare_runs = count < 0, at < 0
            byte_doc = np.repeat(np.arange(len(split)), lengths)[rare_runs]
            rare = [np.r_[0, np.cumsum(np.bincount(d, minlength=len(split)))].astype(np.int32)
                    for d in (doc[rare_words], byte_doc)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("train"), pa.array(sizes + 1), pa.array(lengths),
                 pa.array(np.bincount(doc, count > 0, len(split)).astype(np.int64) + (ends > 0)),
                 pa.array(np.bincount(doc, np.log10(np.maximum(count, 0) + 1) * ~rare_words, len(split))
                          + np.log10(ends + 1) - (sizes + 1) * floor),
                 pa.array(np.add.reduceat(value, begin)),
                 pa.ListArray.from_arrays(rare[0], hashes[rows[rare_words]]),
                 pa.ListArray.from_arrays(rare[1], keys[rare_runs])],
                ["id", "train", "n_tokens", "n_bytes", "n_known", "base_score", "score", "words", "runs"])

    scored = stored(texts.mapInArrow(
        score, f"id {kind}, train boolean, n_tokens long, n_bytes long, n_known long, base_score double, "
               "score double, words array<long>, runs array<long>"
    ).withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = lambda column: scored.select("row", F.explode(column).alias("key")).groupBy("row", "key").agg(
        F.count("key").alias("times"))
    zero = F.lit(0.0)
    late = rare("words").join(words, "key").select(
        "row", F.col("times").alias("known"), (F.col("times") * F.log10(F.col("n") + 1)).alias("base"),
        zero.alias("value")).unionByName(rare("runs").join(runs, "key").select(
            "row", F.lit(0).cast("long").alias("known"), zero.alias("base"),
            (F.col("times") * F.col("value")).alias("value")))
    late = late.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("known", "base", "value")])
    score_sum = F.col("score") + F.coalesce("value", zero)
    return scored.join(late, "row", "left").select(
        F.col("id").alias(id_column), "train", "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("base", zero)).alias("base_score"), score_sum.alias("score"),
        "n_bytes", (-score_sum / np.log10(2) / F.col("n_bytes")).alias("bits_per_byte"))


def score_documents(documents: DataFrame) -> DataFrame:
    """Score a documents table, learning from all but the held-out seventh."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    return score_texts(documents, ~held_out).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score", "bits_per_byte")
