"""Pack token pieces into fixed-size training sequences by linear grouping.

Texts become token ids, and only texts longer than a sequence are cut. Pieces are dealt evenly over
groups, and each group is packed by itself, as the method allows for bins in the thousands:

1. Large pieces are sorted and split into ``SIZES`` sets of equally many; within a set, all count as
   long as the longest. That leaves few sizes, and so few ways to fill a sequence that matter.
2. The best mix of such fillings solves a linear programme, whose columns are made when needed: the
   most valuable filling under the present prices is a knapsack. Its whole part is used.
3. Every place of a filling takes an actual piece of its set, which is as long or shorter.
4. Pieces left over, and then the small ones, go where they fit best.

Rounding costs at most a few sequences per group, so the result stays close to the least possible
number of sequences, ``tokens / size``, wherever pieces small enough to fill the gaps exist.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlake.llm.batches import stored, text_slices

SEQUENCE = 1024
END_ID = 2
GROUP_PIECES = 50_000  # pieces packed together
SIZES = 64  # lengths left after rounding
LOOSE = 256  # a filling that leaves more than 1 / LOOSE of its sequence is given up
SMALL = 8  # pieces up to 1 / SMALL of a sequence are small
CACHED_WORDS = 1_000_000  # a worker forgets them beyond that

# No token reaches from a word into the white space after it. So where every space follows a word,
# the text may be cut before each space, and elsewhere before each run of white space.
WORD = re.compile(r"\s*\S+|\s+")
WIDE_SPACE = re.compile(r"\s ")
NARROW_SPACE = [c + " " for c in " \t\n\v\f\r"]
SEPARATORS = re.compile(r"[\x1c-\x1f]")  # white space for Python, but not for the tokenizer


# How byte-level tokenizers split a text before merging.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Every token's bytes and id, if merges are made in the order of the ids, as ``tiktoken`` makes
    them; None for other tokenizers. Tokenizer files write a byte as itself if it is printable, and
    the others, in order, as the characters from U+0100 on."""
    spec = json.loads(tokenizer_json)
    vocab, split = spec["model"]["vocab"], spec["pre_tokenizer"]
    if (spec["model"]["type"], split["type"], spec["normalizer"]) != ("BPE", "ByteLevel", None) or (
            split["add_prefix_space"] or not split.get("use_regex", True)):
        return None
    made = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
    if any(a >= b for a, b in zip(made, made[1:])):
        return None
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(sorted({*range(256)} - plain))}
    special = {t["content"] for t in spec["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in vocab.items() if token not in special}


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once. Names of special tokens
    in a text are ordinary text."""

    def __init__(self, tokenizer_json: str):
        if ranks := merge_ranks(tokenizer_json):  # the same ids in a third of the time
            import tiktoken

            encode = tiktoken.Encoding("words", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            self.encode_words = lambda words: map(encode, words)
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(tokenizer_json)
            tokenizer.encode_special_tokens = True
            self.encode_words = lambda words: (e.ids for e in tokenizer.encode_batch(words, add_special_tokens=False))
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.after_space: dict[str, int] = {}  # the same for " " + word
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: set[str], known: dict[str, int], before: str) -> None:
        new = list(words.difference(known))
        found = list(self.encode_words([before + w for w in new]))
        start = len(self.ends) - 1
        known.update(zip(new, range(start, start + len(new))))
        flat = np.fromiter(chain.from_iterable(found), np.uint32)
        self.ids = np.concatenate([self.ids, flat])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(i) for i in found], dtype=np.int64)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text."""
        if len(self.ends) > CACHED_WORDS:
            self._clear()
        first, later = [], []  # per text: words as they stand, and words after one space each
        for text in texts:
            if any(c in text for c in NARROW_SPACE) or not text.isascii() and WIDE_SPACE.search(text):
                first.append([text] if SEPARATORS.search(text) else WORD.findall(text))
                later.append([])
            else:
                word, *words = text.split(" ")
                first.append([word])
                later.append(words)
        self._learn(set(chain.from_iterable(first)), self.known, "")
        self._learn(set().union(*later), self.after_space, " ")
        at = np.fromiter(chain.from_iterable(
            chain(map(self.known.__getitem__, a), map(self.after_space.__getitem__, b)) for a, b in zip(first, later)), np.int64)
        sizes = self.ends[at + 1] - self.ends[at]
        taken = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.ends[at] - taken[:-1], sizes) + np.arange(taken[-1])]
        last = np.cumsum([len(a) + len(b) for a, b in zip(first, later)], dtype=np.int64)
        return ids, np.diff(taken[last], prepend=0)


_encoders: dict[int, WordEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                 size: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """``<id_column>, piece, start, length, ids``: the token ids of every text, ended by ``end_id``.

    ``ids`` holds unsigned 32-bit numbers, little end first. A text of more than ``size`` ids is cut so
    that every piece but the first is full; ``piece`` counts them from 0 and ``start`` the ids before.
    Null and empty texts have the end alone. Texts may be of any length, repeated rows are encoded each
    time, and rows without an id keep it null. Other columns are ignored. The tokenizer file is read
    once and travels with the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())  # a file of a few megabytes
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(tokenizer.value)
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = WordEncoder(tokenizer.value)
        for part in text_slices(batches):
            texts = [t or "" for t in part.column("text").to_pylist()]
            ids, counts = _encoders[key].encode(texts)
            ids = np.insert(ids, np.cumsum(counts), end_id)
            total = counts + 1
            pieces = -(-total // size)
            row = np.repeat(np.arange(len(texts)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = total - size * (pieces - 1)
            start = np.where(piece == 0, 0, first[row] + (piece - 1) * size)
            length = np.where(piece == 0, first[row], size)
            offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
            held = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), held],
                ["id", "piece", "start", "length", "ids"])

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_column)


def best_filling(prices: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """How many pieces of each size fill ``room`` at the highest total price."""
    value, steps = np.zeros(room + 1), []
    before = np.arange(room + 1) - sizes[:, None]
    for _ in range(room // int(sizes.min())):
        offered = np.where(before >= 0, value[before] + prices[:, None], -1.0)
        chosen, best = offered.argmax(axis=0), offered.max(axis=0)
        better = best > value + 1e-12
        if not better.any():
            break
        steps.append(np.where(better, chosen, -1))
        value = np.where(better, best, value)
    counts, left = np.zeros(len(sizes), np.int64), room
    for chosen in reversed(steps):
        if (item := chosen[left]) >= 0:
            counts[item] += 1
            left -= int(sizes[item])
    return counts


def fillings(sizes: np.ndarray, counts: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Fillings (one column each) and how often to use them, to place ``counts`` pieces of ``sizes``
    in the fewest bins of ``room``, fractions allowed."""
    basis = np.diag(room // sizes).astype(float)
    for _ in range(50 * len(sizes)):  # any basis on the way is a valid, if wider, packing
        inverse = np.linalg.inv(basis)
        used = inverse @ counts
        prices = inverse.sum(axis=0)
        column = best_filling(prices, sizes, room).astype(float)
        if prices @ column <= 1 + 1e-3:  # within a thousandth of the best
            break
        step = inverse @ column
        grows = step > 1e-9
        out = np.argmin(np.where(grows, used / np.where(grows, step, 1.0), np.inf))
        basis[:, out] = column
    return basis.round().astype(np.int64), np.linalg.solve(basis, counts)


class Pool:
    """Pieces that wait for a place, by length, with a bit for each length that occurs."""

    def __init__(self, lengths: np.ndarray, pieces: np.ndarray, room: int):
        self.waiting: list[list[int]] = [[] for _ in range(room + 1)]
        for piece, length in zip(pieces.tolist(), lengths[pieces].tolist()):
            self.waiting[length].append(piece)
        self.occurring = sum(1 << length for length, held in enumerate(self.waiting) if held)

    def take(self, room: int) -> tuple[int, int] | None:
        """The longest piece of at most ``room``, and its length."""
        fitting = self.occurring & ((2 << room) - 1)
        if not fitting:
            return None
        length = fitting.bit_length() - 1
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            self.occurring ^= 1 << length
        return piece, length


def pack_lengths(lengths: np.ndarray, room: int = SEQUENCE) -> np.ndarray:
    """The sequence of every piece, numbered from 0, so that none holds more than ``room``."""
    order = np.argsort(-lengths, kind="stable")
    large = order[:int(np.searchsorted(-lengths[order], -(room // SMALL)))]
    sequence = np.full(len(lengths), -1, np.int64)
    rooms: list[list[int]] = [[] for _ in range(room + 1)]  # the sequences by the room they have left
    count, pool = 0, Pool(lengths, large, room)
    if len(large):
        sets = np.array_split(lengths[large], min(SIZES, len(large)))
        sizes, which = np.unique([s[0] for s in sets], return_inverse=True)
        columns, used = fillings(sizes, np.bincount(which, [len(s) for s in sets]), room)
        for column, times in zip(columns.T, np.floor(used + 1e-6).astype(int)):
            places = np.repeat(sizes, column)[::-1].tolist()
            for _ in range(times):
                left, taken = room, []
                for i, size in enumerate(places):
                    # the last place takes whatever fills the sequence best
                    if found := pool.take(left if i == len(places) - 1 else min(size, left)):
                        taken.append(found[0])
                        left -= found[1]
                if left <= room // LOOSE:
                    sequence[taken] = count
                    rooms[left].append(count)
                    count += 1
    open_rooms = sum(1 << left for left in range(1, room + 1) if rooms[left])
    for piece in order[sequence[order] < 0].tolist():
        need = int(lengths[piece])
        if fitting := open_rooms >> need:
            left = need + (fitting & -fitting).bit_length() - 1
            number = rooms[left].pop()
            if not rooms[left]:
                open_rooms ^= 1 << left
        else:
            left, number, count = room, count, count + 1
        sequence[piece] = number
        if left := left - need:
            rooms[left].append(number)
            open_rooms |= 1 << left
    return np.unique(sequence, return_inverse=True)[1]


def pack(pieces: DataFrame, size: int = SEQUENCE, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (with a ``length`` from 1 to ``size``) with ``sequence_id`` and ``offset``, their place
    in it. Sequences have no gaps; all columns are kept, and rows of a sequence come one after another.

    Pieces are dealt in turn to groups of about ``group_pieces``, whatever they hold, so equal rows and
    hot sources are spread.
    """
    pieces = stored(pieces, "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))
    columns = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        lengths = table.column("length").to_numpy()
        sequence = pack_lengths(lengths, size)
        order = np.argsort(sequence, kind="stable")
        sequence, ends = sequence[order], np.cumsum(lengths[order])
        begins = ends - lengths[order]
        new = np.diff(sequence, prepend=-1) > 0
        offset = begins - np.repeat(begins[new], np.diff(np.append(np.flatnonzero(new), len(new))))
        group = TaskContext.get().partitionId() << 32
        table = table.take(pa.array(order)).combine_chunks()
        yield from pa.Table.from_arrays([*table.columns, pa.array(group + sequence), pa.array(offset)],
                                        [*columns, "sequence_id", "offset"]).to_batches(10_000)

    schema = pieces.drop("sequence_id", "offset").withColumns(
        {c: F.lit(0).cast("long") for c in ("sequence_id", "offset")}).schema
    return pieces.repartition(groups).mapInArrow(run, schema)
