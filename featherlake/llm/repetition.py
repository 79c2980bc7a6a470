"""Quality rules on repetition, from a suffix array over each text's words.

The suffix array sorts all positions of a text by what follows them. Neighbours in that order
share the longest repeats, so their common prefixes are the intervals of maximal repeated
passages. The union of those passages gives the share of a text that repeats itself, the
longest one its worst repeat.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlake.llm.batches import text_slices

WINDOW = 5  # words of the windows whose repeats the basic rule counts
MIN_REPEAT = 8  # words from which on a repeat counts as a repeated passage
# Share of a text's word characters in repeated passages. Where texts pass the rule on windows, those
# beyond a tenth are marked as bad three times as often as the rest.
MAX_COVERED = 0.1
MAX_REPEAT = 60  # words of the longest repeated passage
BLANKS, SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Positions sorted by what follows, and for every power of two the classes of equal runs.

    ``codes`` must end with a value that occurs once. Only positions that still tie with
    others are sorted again when the compared length doubles.
    """
    order = np.argsort(codes, kind="stable")
    place = np.arange(len(codes))
    new = np.r_[True, np.diff(codes[order]) != 0]
    rank = np.empty(len(codes), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, place, 0))
    classes, width, tied = [rank.copy()], 1, place
    while True:
        own = rank[order[tied]]
        alone = np.r_[True, own[1:] != own[:-1]] & np.r_[own[1:] != own[:-1], True]
        tied = tied[~alone]
        if not len(tied):
            return order, classes
        at = order[tied]
        key = rank[at] * len(codes) + rank[at + width]
        by = np.argsort(key, kind="stable")
        order[tied], key = at[by], key[by]
        new = np.r_[True, key[1:] != key[:-1]]
        rank[order[tied]] = np.maximum.accumulate(np.where(new, tied, 0))
        classes.append(rank.copy())
        width *= 2


def longest_repeats(codes: np.ndarray) -> np.ndarray:
    """For every position, the longest run starting there that starts elsewhere too."""
    order, classes = suffix_array(codes)
    pair = np.flatnonzero(classes[0][order[1:]] == classes[0][order[:-1]])
    a, b = order[pair], order[pair + 1]
    common = np.zeros(len(pair), np.int64)
    for k in range(len(classes) - 1, -1, -1):
        same = classes[k][a + common] == classes[k][b + common]
        common += same.astype(np.int64) << k
    longest = np.zeros(len(codes), np.int64)
    longest[a] = common  # every position is the first of one pair and the second of another
    longest[b] = np.maximum(longest[b], common)
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the spans."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Counts and repeats of every text, from one suffix array over all of them."""
    words = [t.split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    number = defaultdict(count().__next__)
    flat = np.fromiter(map(number.__getitem__, chain.from_iterable(words)), np.int64)
    letters = np.fromiter(map(len, chain.from_iterable(words)), np.int64)
    # one code per word and text, and a last code of its own for every text
    doc = np.repeat(np.arange(len(texts)), sizes + 1)
    ends = np.cumsum(sizes + 1) - 1
    inside = np.ones(len(doc), bool)
    inside[ends] = False
    codes, weight = np.empty(len(doc), np.int64), np.zeros(len(doc), np.int64)
    codes[inside], weight[inside] = flat * len(texts) + doc[inside], letters
    codes[ends] = -1 - np.arange(len(texts))
    repeat = longest_repeats(codes)
    starts = np.r_[0, ends[:-1] + 1]
    window = np.flatnonzero(repeat >= WINDOW)
    passage = np.flatnonzero(repeat >= MIN_REPEAT)
    in_passage = covered(passage, repeat[passage], len(doc))
    lines = [[line for line in t.split(b"\n") if line.strip()] for t in texts]
    return {
        "n_words": sizes,
        "n_symbols": np.array([sum(map(t.count, SYMBOLS)) for t in texts], np.int64),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": np.add.reduceat(covered(window, np.full(len(window), WINDOW), len(doc)).astype(np.int64), starts),
        "longest_repeat": np.maximum.reduceat(repeat, starts),
        "covered": np.add.reduceat(in_passage * weight, starts) / np.maximum(1, np.add.reduceat(weight, starts)),
    }


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Judge every text by its repetition.

    One row per input row: ``<id_column>, n_words, word_chars`` (characters in words),
    ``n_symbols, n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in
    five-word windows that occur twice), ``base_failed`` (under ten words, or over a fifth in
    such windows), ``longest_repeat`` (words), ``covered`` (share of the text in repeated
    passages) and ``kept``. Null, empty and blank texts have no words and fail. Repeated rows
    are judged alike; other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            if not part.num_rows:
                continue
            texts = [t or b"" for t in part.column("text").cast(pa.binary()).to_pylist()]
            found = measure(texts)
            chars = pc.fill_null(pc.utf8_length(part.column("text")), 0).to_numpy(zero_copy_only=False)
            found["word_chars"] = chars - np.array([sum(map(t.count, BLANKS)) for t in texts], np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array(found[c].astype(np.int64)) for c in counts),
                 pa.array(found["covered"])], ["id", *counts, "covered"])

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(run, ", ".join([f"id {kind}", *(f"{c} long" for c in counts), "covered double"]))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("covered") <= MAX_COVERED)
                        & (F.col("longest_repeat") <= MAX_REPEAT))
            .select(F.col("id").alias(id_column), *counts[:5], "base_failed", "kept", "longest_repeat", "covered"))
