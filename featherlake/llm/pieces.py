"""N-best segmentation into the pieces of a SentencePiece vocabulary, and exact decoding.

A text's lattice has an edge for every piece that matches at a position. Forward Viterbi gives
the best score of every prefix; these scores are exact heuristics for an A-star search that
runs backward from the end, so complete segmentations come out best first. Pieces hold spaces
only in front of other characters or alone, and few reach from letters to other characters. This
cuts the lattice into words, each with all spaces before it, which are segmented once and
remembered. A text's N best segmentations differ from the best one only in the N - 1 words whose
second choice costs least, so the search over exactly those words gives the text's N best. A
vocabulary with pieces that go on after a space leaves the text in one lattice.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
import heapq
from itertools import chain
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlake.llm.batches import text_slices

REMEMBERED_WORDS = 600_000
SPACE = "▁"  # how vocabulary files write a space

Edge = tuple[int, int, tuple[int, ...], float]  # from, to, piece ids, log probability


@dataclass
class Vocabulary:
    """Pieces by text with their log probabilities, and what every id decodes to."""

    pieces: dict[str, tuple[int, float]]
    bytes_of: list[bytes]
    byte_ids: dict[int, int]
    byte_score: float
    unknown: int

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model file.

        Unigram models store log probabilities. Merge-based ones store only ranks, which are
        read as the ranks of a Zipf distribution.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        scores = {i: model.get_score(i) for i in plain}
        if all(s == int(s) for s in scores.values()):
            weight = math.log(sum(1 / (r + 2.7) for r in range(len(plain))))
            scores = {i: -math.log(2.7 - max(s, -len(ids))) - weight for i, s in scores.items()}
        texts = {i: model.id_to_piece(i).replace(SPACE, " ") for i in plain}
        raw = {i: int(model.id_to_piece(i)[3:5], 16) for i in ids if model.is_byte(i)}
        return cls({t: (i, scores[i]) for i, t in texts.items()},
                   [bytes([raw[i]]) if i in raw else texts.get(i, "").encode() for i in ids],
                   {b: i for i, b in raw.items()}, min(scores.values()), model.unk_id())


def run_pattern(pieces: list[str]) -> re.Pattern:
    """Cuts a text where a space follows another character, unless a piece spans such a place."""
    return re.compile(r"(?s:.+)" if any(" " in t.lstrip(" ") for t in pieces) else r" +[^ ]*|[^ ]+")


def word_pattern(pieces: list[str]) -> re.Pattern:
    """Cuts a text at places that no piece spans.

    Letters part from other characters unless pieces join them; characters that do join are
    counted with the others. Spaces stay with what follows them.
    """
    runs = run_pattern(pieces)
    if runs.fullmatch("a b"):
        return runs
    joined: set[str] = set()
    for _ in range(3):
        letter = re.compile(rf"[^\W\d_{re.escape(''.join(sorted(joined)))}]")
        mixed = [t for t in pieces if len({bool(letter.match(c)) for c in t.lstrip(" ")}) > 1]
        if not mixed:
            own = letter.pattern
            return re.compile(rf" *{own}+| *(?:(?!{own})[^ ])+| +")
        joined |= {c for t in mixed for c in t if letter.match(c)}
    return runs


class Segmenter(dict):
    """Encodes and decodes texts.

    Maps every run of characters between spaces that it has seen, with the spaces before it, to
    a row of its tables; the words that such runs consist of are remembered apart.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.runs = run_pattern(list(vocabulary.pieces)).findall
        self.split = word_pattern(list(vocabulary.pieces)).findall
        # pieces by their characters: each leads to [next characters, piece id or -1, score]
        self.tree: dict[str, list] = {}
        for text, (piece, score) in vocabulary.pieces.items():
            following = self.tree
            for character in text:
                node = following.setdefault(character, [{}, -1, 0.0])
                following = node[0]
            node[1:] = piece, score
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.words: dict[str, tuple[tuple[int, ...], float, float]] = {}
        self.ids, self.starts = array("i"), array("q", [0])
        self.scores, self.gaps = array("d"), array("d")

    def as_bytes(self, character: str) -> tuple[tuple[int, ...], float]:
        """The ids and score of a character that is no piece."""
        v = self.vocabulary
        ids = tuple(v.byte_ids.get(b, v.unknown) for b in character.encode("utf-8", "surrogatepass"))
        return ids, v.byte_score * len(ids)

    def lattice(self, text: str) -> list[Edge]:
        """All edges by starting position."""
        edges, size = [], len(text)
        for i in range(size):
            single, following, j = False, self.tree, i
            while j < size and (node := following.get(text[j])):
                j += 1
                following, piece, score = node
                if piece >= 0:
                    edges.append((i, j, (piece,), score))
                    single = single or j == i + 1
            if not single:
                edges.append((i, i + 1, *self.as_bytes(text[i])))
        return edges

    def __missing__(self, run: str) -> int:
        total, gap = 0.0, math.inf
        for word in self.split(run):
            known = self.words.get(word)
            if known is None:
                known = self.words[word] = self.best_two(word)
            self.ids.extend(known[0])
            total += known[1]
            gap = min(gap, known[2])
        self.starts.append(len(self.ids))
        self.scores.append(total)
        self.gaps.append(gap)
        self[run] = place = len(self.scores) - 1
        return place

    def best_two(self, text: str) -> tuple[tuple[int, ...], float, float]:
        """A word's best piece ids, their score and what the second choice loses, by Viterbi
        with the two best scores of every prefix."""
        size, tree = len(text), self.tree
        best, second = [0.0] + [-math.inf] * size, [-math.inf] * (size + 1)
        last: list = [None] * (size + 1)
        for i in range(size):
            here, other, single = best[i], second[i], False
            following, j = tree, i
            while j < size and (node := following.get(text[j])):
                j += 1
                following, piece, cost = node
                if piece >= 0:
                    single = single or j == i + 1
                    score, before = here + cost, best[j]
                    if score > before:
                        second[j] = before if before > other + cost else other + cost
                        best[j], last[j] = score, (i, piece)
                    elif score > second[j]:
                        second[j] = score
            if not single:
                ids, cost = self.as_bytes(text[i])
                if here + cost > best[i + 1]:
                    second[i + 1] = max(best[i + 1], other + cost)
                    best[i + 1], last[i + 1] = here + cost, (i, ids)
                else:
                    second[i + 1] = max(second[i + 1], here + cost)
        path, at = [], size
        while at:
            at, ids = last[at]
            path.extend(reversed(ids) if isinstance(ids, tuple) else (ids,))
        return tuple(reversed(path)), best[size], best[size] - second[size]

    def search(self, words: list[str], n: int) -> list[tuple[float, list[Edge]]]:
        """The ``n`` best paths through the words' lattices, one after another; best first."""
        size = sum(map(len, words))
        best, ending, shift = [0.0] + [-math.inf] * size, {}, 0
        for word in words:
            for i, j, ids, score in self.lattice(word):
                i, j = i + shift, j + shift
                best[j] = max(best[j], best[i] + score)
                ending.setdefault(j, []).append((i, j, ids, score))
            shift += len(word)
        found, order = [], 0
        heap = [(-best[size], 0, size, 0.0, None)]
        while heap and len(found) < n:
            _, _, at, tail, path = heapq.heappop(heap)
            if at == 0:
                edges = []
                while path:
                    edges.append(path[0])
                    path = path[1]
                found.append((tail, edges))
                continue
            for edge in ending[at]:
                order += 1
                score = tail + edge[3]
                heapq.heappush(heap, (-(score + best[edge[0]]), order, edge[0], score, (edge, path)))
        return found

    def choices(self, words: list[str], open_: list[int], total: float, ends: np.ndarray,
                n: int) -> list[dict]:
        """The ``n`` best segmentations of a text, given the words in which they can differ."""
        paths = self.search([word for w in open_ for word in self.split(words[w])], n)
        found = [{"score": total, "changes": []}]
        for score, edges in paths[1:]:
            changes, at, own = [], 0, iter(edges)
            for w in open_:
                end, ids = at + len(words[w]), ()
                while at < end:
                    edge = next(own)
                    ids, at = ids + edge[2], edge[1]
                start = int(ends[w - 1]) if w else 0
                known = self[words[w]]
                if ids != tuple(self.ids[self.starts[known]:self.starts[known + 1]]):
                    changes.append({"at": start, "pieces": int(ends[w]) - start, "ids": ids})
            found.append({"score": total + score - paths[0][0], "changes": changes})
        return found

    def encode(self, texts: list[str], n: int = 1) -> tuple[np.ndarray, np.ndarray, list[list[dict]]]:
        """All texts' piece ids in a row, how many belong to each, and each text's ``n`` best
        segmentations as changes to the best one."""
        if len(self) > REMEMBERED_WORDS or len(self.ids) > 10 * REMEMBERED_WORDS:
            self.forget()
        split = [self.runs(" " + t) if t else [] for t in texts]
        rows = np.fromiter(map(self.__getitem__, chain.from_iterable(split)), np.int64)
        starts, stored = (np.array(a, dtype=np.int64) for a in (self.starts, self.ids))
        scores, gaps = np.array(self.scores)[rows], np.array(self.gaps)[rows]
        sizes = (starts[1:] - starts[:-1])[rows]
        ends = np.cumsum(sizes)
        ids = stored[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[rows] - ends + sizes, sizes)]
        counts, choices, at = np.zeros(len(texts), np.int32), [], 0
        for i, words in enumerate(split):
            own = slice(at, at := at + len(words))
            counts[i] = sizes[own].sum()
            total = float(scores[own].sum())
            if not words or n == 1:
                choices.append([{"score": total, "changes": []}])
                continue
            least = np.argpartition(gaps[own], n - 2)[:n - 1] if len(words) > n else np.arange(len(words))
            choices.append(self.choices(words, sorted(least.tolist()), total, np.cumsum(sizes[own]), n))
        return ids.astype(np.int32), counts, choices

    def decode(self, ids) -> str:
        """The text of piece ids; the exact inverse of every segmentation."""
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, ids)).decode(
            "utf-8", "surrogatepass")[1:]


_ready: dict[str, Segmenter] = {}


def ready_segmenter(model_path: str, vocabulary: Vocabulary) -> Segmenter:
    """The worker's segmenter for a vocabulary, which keeps its words from task to task."""
    if model_path not in _ready:
        _ready.clear()
        _ready[model_path] = Segmenter(vocabulary)
    return _ready[model_path]


CHOICES = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct(
    [("at", pa.int32()), ("pieces", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))


def encode_texts(docs: DataFrame, model_path: str, n: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Segment whole texts into pieces, with the ``n`` best segmentations of each.

    One row per input row: ``<id_column>``; ``ids``, the best segmentation; ``n_tokens``;
    ``choices``, the segmentations best first, each with its ``score`` (log probability) and
    ``changes`` to the best one (from piece ``at`` on, ``pieces`` pieces become ``ids``); and
    ``exact``, whether decoding ``ids`` gives back the text. Null and empty texts have no
    pieces and one choice. Repeated rows are kept; other columns are ignored. The vocabulary is
    read once from ``model_path`` and travels with the tasks.
    """
    vocabulary = Vocabulary.load(model_path)
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = ready_segmenter(model_path, vocabulary)
        for part in text_slices(batches):
            texts = [t or "" for t in part.column("text").to_pylist()]
            ids, sizes, choices = segmenter.encode(texts, n)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            flat = ids.tolist()
            exact = [segmenter.decode(flat[a:b]) == t for t, a, b in zip(texts, offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.ListArray.from_arrays(offsets, ids), pa.array(sizes),
                 pa.array(choices, CHOICES), pa.array(exact, pa.bool_())],
                ["id", "ids", "n_tokens", "choices", "exact"])

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"id {kind}, ids array<int>, n_tokens int, choices array<struct<score:double,"
             "changes:array<struct<at:int,pieces:int,ids:array<int>>>>>, exact boolean"
    ).withColumnRenamed("id", id_column)


def decode_texts(encoded: DataFrame, model_path: str, ids_column: str = "ids",
                 text_column: str = "text") -> DataFrame:
    """Add ``text_column``, the text of ``ids_column``; null stays null, no pieces give ''."""
    vocabulary = Vocabulary.load(model_path)
    schema = encoded.withColumn(text_column, F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = ready_segmenter(model_path, vocabulary)
        for batch in batches:
            texts = [None if ids is None else segmenter.decode(ids)
                     for ids in batch.column(ids_column).to_pylist()]
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns[text_column] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_pydict({f.name: columns[f.name] for f in schema})

    return encoded.mapInArrow(run, schema)
