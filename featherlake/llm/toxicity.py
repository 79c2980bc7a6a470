"""Toxicity by weak supervision: many weak voters, a generative label model, a linear classifier.

Voters are lexicon entries (whole words and word beginnings that labelled texts tie to
toxicity) and fixed patterns such as masked profanity. No single voter decides. A generative
model treats the true label as hidden, estimates by expectation maximisation how often each
voter fires on toxic and on clean texts, measures which voters still fire together once the
label is known, and joins those into one voice so that near-synonyms do not vote twice. Its
posterior labels then train a logistic regression over the voters and further weaker terms,
which scores every text.

The model is fitted on a sample of at most ``SAMPLE_ROWS`` labelled rows; scoring reads every
text whole. Only the text enters a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
import math
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlake.llm.batches import text_slices

SAMPLE_ROWS = 5000  # labelled rows the model is fitted on
BEGINNINGS = (4, 5, 6, 7, 8)  # letters of the word beginnings considered as terms
MAX_TERMS = 2000
MAX_VOTERS = 200
MIN_TEXTS = 4  # toxic texts that must hold a term
FALSE_TERMS = 0.5  # terms expected to be picked by chance alone
HASHED_TERMS = 1 << 22
REMEMBERED_WORDS = 200_000

WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)*")
PATTERNS = {
    "masked word": re.compile(r"\b\w+[*#@$%]{2,}\w*"),
    "shouting": re.compile(r"(?:\b[A-Z]{3,}\b[ ,!]*){4,}"),
    "repeated marks": re.compile(r"[!?]{3,}"),
}


def terms_of(word: str) -> list[str]:
    """A lower-case word itself and, marked ``^``, its beginnings."""
    return [word, *("^" + word[:n] for n in BEGINNINGS if n <= len(word))]


@dataclass
class Model:
    """Weights of terms and patterns, and the bias of the linear classifier."""

    terms: dict[str, float]
    patterns: dict[str, float]
    bias: float

    def scorer(self):
        """A function from a text to its probability of being toxic."""
        known: dict[str, tuple[str, ...]] = {}

        def terms_in(word: str) -> tuple[str, ...]:
            found = known.get(word)
            if found is None:
                found = tuple(t for t in terms_of(word) if t in self.terms)
                if len(known) < REMEMBERED_WORDS:
                    known[word] = found
            return found

        def score(text: str | None) -> float:
            text = text or ""
            present = {t for w in set(WORD.findall(text.lower())) for t in terms_in(w)}
            total = self.bias + sum(self.terms[t] for t in sorted(present))
            total += sum(w for name, w in self.patterns.items() if w and PATTERNS[name].search(text))
            return 1 / (1 + math.exp(-max(-50.0, min(50.0, total))))

        return score


def _log_tail(hits: int, texts: int, share: float) -> float:
    """Log of the chance of ``hits`` or more toxic ones among ``texts`` (Chernoff bound)."""
    rate = hits / texts
    if rate <= share:
        return 0.0
    other = (1 - rate) * math.log((1 - rate) / (1 - share)) if rate < 1 else 0.0
    return -texts * (rate * math.log(rate / share) + other)


def telling_terms(positive: Counter, negative: Counter, texts: tuple[int, int]) -> list[str]:
    """Terms tied to toxic texts beyond what chance would give among so many terms.

    The counters say how many toxic and clean texts hold a term, ``texts`` how many there are.
    """
    share = texts[0] / sum(texts)
    limit = math.log(FALSE_TERMS / max(1, len(positive)))
    ranked = sorted((_log_tail(n, n + negative[t], share), len(t), t) for t, n in positive.items())
    return [t for tail, _, t in ranked if tail < limit][:MAX_TERMS]


def original(words: set[str]) -> tuple:
    """A key that a text shares with its copies and lightly edited copies.

    The two long words with the smallest hashes nearly always survive an edit. A text with few
    long words is told by all its words.
    """
    long = sorted((zlib.crc32(w.encode()), w) for w in words if len(w) > 6)
    return tuple(long[:2]) if len(long) >= 8 else tuple(sorted(words))


def label_posteriors(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray,
                     rounds: int = 25) -> np.ndarray:
    """Each row's probability of being toxic under the generative model of all voters.

    ``votes`` is a 0/1 matrix; a voter that does not fire abstains. The given label is one more
    voter, a reliable one that never abstains, so a wrong label can be outvoted. Voters whose
    votes correlate over 0.4 given the label form one voice, which fires when any of them does.
    """
    posterior = labels.astype(float)

    def rates(v: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        toxic, clean = p * weights, (1 - p) * weights
        return (v.T @ toxic + 0.1) / (toxic.sum() + 1), (v.T @ clean + 0.1) / (clean.sum() + 1)

    on, off = rates(votes, posterior)
    rest = votes - np.outer(posterior, on) - np.outer(1 - posterior, off)
    spread = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
    related = (rest.T @ rest) / np.outer(spread, spread) > 0.4
    voices, free = [], np.ones(votes.shape[1], bool)
    for j in range(votes.shape[1]):
        if free[j]:
            group = related[j] & free
            group[j] = True
            free &= ~group
            voices.append(votes[:, group].max(axis=1))
    voices = np.array(voices).T
    prior = np.average(labels, weights=weights)
    for _ in range(rounds):
        on, off = rates(voices, posterior)
        hit, slip = (np.clip(r, *bounds) for r, bounds in zip(rates(labels, posterior),
                                                               ((0.8, 0.99), (0.002, 0.05))))
        log_odds = (math.log(prior / (1 - prior)) + voices @ np.log(on / off)
                    + np.where(labels == 1, math.log(hit / slip), math.log((1 - hit) / (1 - slip))))
        posterior = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return posterior


def fit_linear(features: np.ndarray, target: np.ndarray, weights: np.ndarray,
               penalty: float = 1.0, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weighted logistic regression on soft labels by accelerated gradient descent."""
    x = np.hstack([features, np.ones((len(features), 1))])
    return descend(lambda w: x @ w, lambda v: x.T @ v, features.shape[1], target, weights, penalty, steps)


def descend(forward: Callable[[np.ndarray], np.ndarray], backward: Callable[[np.ndarray], np.ndarray], width: int,
            target: np.ndarray, weights: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """As ``fit_linear``, for ``width`` features that are given by two products: ``forward`` multiplies them,
    and a last column of ones, by a vector, and ``backward`` does so with the matrix transposed."""
    decay = np.r_[np.full(width, penalty), 0.0]
    norm, size = np.ones(width + 1), 1.0
    for _ in range(20):  # the curvature's largest eigenvalue sets the step
        norm = backward(weights * forward(norm))
        size = np.linalg.norm(norm)
        norm /= size
    step = 1 / (0.25 * size + penalty)
    w = look = np.zeros(width + 1)
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(forward(look), -30, 30)))
        new = look - step * (backward(weights * (p - target)) + decay * look)
        look, w = new + k / (k + 3) * (new - w), new
    return w[:-1], float(w[-1])


def fit(texts: list[str | None], toxic: list[int], weights: list[float] | None = None) -> Model:
    """Fit voters, label model and classifier on labelled texts; ``weights`` undo uneven sampling.

    Without a toxic and a clean text among them there is nothing to learn: every text scores
    near 1 if all are toxic and near 0 otherwise.
    """
    if not toxic or min(toxic) == max(toxic):
        return Model({}, {}, 30.0 if toxic and toxic[0] else -30.0)

    def terms_in(text: str | None) -> set[str]:
        return {t for w in set(WORD.findall((text or "").lower())) for t in terms_of(w)}

    # copies of one text are one piece of evidence
    first: dict[tuple, int] = {}
    for i, text in enumerate(texts):
        first.setdefault((toxic[i], original(set(WORD.findall((text or "").lower())))), i)
    rows = sorted(first.values())
    labels = np.array([toxic[i] for i in rows], dtype=np.int64)
    weights = np.array([weights[i] if weights else 1.0 for i in rows])
    # texts are read again for every step below, so that no step holds the terms of all of them;
    # hashed counts first leave out the many terms that too few toxic texts share
    slots = np.zeros(HASHED_TERMS, np.uint16)
    for i in rows:
        if toxic[i]:
            slots[list({zlib.crc32(t.encode()) % HASHED_TERMS for t in terms_in(texts[i])})] += 1
    positive, negative = Counter(), Counter()
    for i in rows:
        if toxic[i]:
            positive.update(t for t in terms_in(texts[i]) if slots[zlib.crc32(t.encode()) % HASHED_TERMS] >= MIN_TEXTS)
    positive = Counter({t: n for t, n in positive.items() if n >= MIN_TEXTS})
    for i in rows:
        if not toxic[i]:
            negative.update(terms_in(texts[i]) & positive.keys())
    terms = telling_terms(positive, negative, (int(labels.sum()), int((1 - labels).sum())))
    places = {t: i for i, t in enumerate(terms)}
    x = np.zeros((len(rows), len(terms)), np.uint8)
    for row, i in enumerate(rows):
        x[row, [places[t] for t in terms_in(texts[i]) if t in places]] = 1
    # terms found in the same texts are one term, told by the longest
    kept: dict[bytes, int] = {}
    for j in sorted(range(len(terms)), key=lambda j: (-len(terms[j]), terms[j])):
        kept.setdefault(np.packbits(x[:, j] > 0).tobytes(), j)
    columns = sorted(kept.values())
    terms = [terms[j] for j in columns]
    signs = np.array([[p.search(texts[i] or "") is not None for p in PATTERNS.values()] for i in rows])
    x = np.hstack([x[:, columns], signs])
    voters = np.r_[:min(MAX_VOTERS, len(terms)), len(terms):x.shape[1]]
    posterior = label_posteriors(x[:, voters], labels, weights)
    found, bias = fit_linear(x, posterior, weights)
    return Model({t: float(w) for t, w in zip(terms, found)},
                 {n: float(w) for n, w in zip(PATTERNS, found[len(terms):])}, bias)


def training_sample(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str,
                    label_column: str, rows: int = SAMPLE_ROWS) -> tuple[list, list, list]:
    """Texts, labels and weights of at most ``rows`` labelled documents, half of them toxic.

    Of each kind, those whose ids have the least hashes are taken; the weights restore the
    kinds' shares.
    """
    known = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
             .groupBy(id_column).agg(F.max((F.col(label_column) > 0).cast("int")).alias("_label")))
    shares = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    order = [F.xxhash64(id_column), F.col(id_column)]
    chosen = [known.where(F.col("_label") == kind).orderBy(*order).limit(rows // 2) for kind in (0, 1)]
    table = (docs.select(id_column, text_column).join(F.broadcast(chosen[0].union(chosen[1])), id_column)
             .select(id_column, text_column, "_label").toArrow())
    table = table.take(pa.array(np.argsort(table.column(0).to_numpy(), kind="stable")))
    kinds = table.column(2).to_pylist()
    return table.column(1).to_pylist(), kinds, [max(1.0, 2 * shares[k] / rows) for k in kinds]


def score_texts(docs: DataFrame, model: Model, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """``(<id_column>, score)`` for every row: the probability that the text is toxic."""
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for part in text_slices(batches):
            scores = [score(t) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(scores, pa.float64())],
                                             ["id", "score"])

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"id {kind}, score double").withColumnRenamed("id", id_column)


def held_out(id_column: str):
    """Column: rows whose labels are kept for testing and never learned from, one in five."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(5)) == 0


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model learned from the labels outside the held-out fifth.

    One row ``(doc_id, held_out, score, predicted)`` per input row. Null, empty and blank texts
    get the score of a text without any sign. Repeated rows are kept; labels that repeat count
    once, as toxic if any says so; labels of absent documents are ignored, and so are all
    further columns of both tables.
    """
    model = fit(*training_sample(documents, labels.where(~held_out("doc_id")), "doc_id", "text", "toxic"))
    return score_texts(documents, model).select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def clean_documents(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``documents`` without those that score as toxic, all columns kept."""
    model = fit(*training_sample(documents, labels.where(~held_out("doc_id")), id_column,
                                 text_column, "toxic"))
    columns = documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for part in text_slices(batches, text_column):
            keep = [score(t) < 0.5 for t in part.column(text_column).to_pylist()]
            yield part.filter(pa.array(keep, pa.bool_()))

    return documents.select(*columns).mapInArrow(run, documents.schema)
