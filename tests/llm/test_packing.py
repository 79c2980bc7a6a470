"""Packing: pieces equal the tokenizer's own ids, sequences are valid and close to the fewest
possible. All texts are made up."""

from itertools import product
import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
import pytest
from tokenizers import Tokenizer

from featherlake.llm import packing


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_and_sequences_of_whole_texts(spark, tokenizer_path):
    rng = random.Random(2)
    texts = [None, "", " ", "a  b   c\n\n  d\t\n e's don't!! \x1c!\x1d x  y　z <|endoftext|> é", "x\x1c y", " lead", "trail ",
             "é\x85 z\xa0 q", "word " * 30_000] + [" ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(900))) for _ in range(80)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(0) for c in ("piece", "ids", "offset", "id")})
    packed = packing.pack(packing.token_pieces(docs, tokenizer_path), group_pieces=60)
    got = packed.collect()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    expected = []
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        cuts = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        expected += [(str(i), n, a, b - a, np.array(ids[a:b], "<u4").tobytes()) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, bytes(r.ids)) for r in got) == sorted(expected)

    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(held)]).tolist()]
        assert [offset for offset, _ in sorted(held)] == ends[:-1] and ends[-1] <= 1024
    assert packing.pack(packing.token_pieces(docs.limit(0), tokenizer_path)).count() == 0
    digest = packed.where("doc_id = 5").select(F.crc32("ids")).first()[0]
    assert digest == zlib.crc32(next(e[4] for e in expected if e[0] == "5"))


@pytest.mark.parametrize("low, high", [(1, 1024), (300, 700), (1, 60), (200, 2000)])
def test_sequences_are_few(low, high):
    """Against the tokens themselves, and where pieces are large against best fit, longest first."""
    lengths = np.minimum(np.random.default_rng(1).integers(low, high, 20_000), 1024)
    sequence = packing.pack_lengths(lengths)
    assert np.bincount(sequence, lengths).max() <= 1024
    room, best_fit = [], 0
    for need in np.sort(lengths)[::-1][:0 if high < 100 else None].tolist():
        at = np.searchsorted(room, need)
        left = room.pop(at) if at < len(room) else 1024
        best_fit += left == 1024
        room.insert(int(np.searchsorted(room, left - need)), left - need)
    assert sequence.max() + 1 <= max(best_fit * 1.0005, -(-lengths.sum() // 1024))


def test_best_filling_equals_trying_all():
    rng = np.random.default_rng(7)
    for _ in range(20):
        sizes, prices = np.sort(rng.choice(np.arange(20, 70), 4, replace=False)), rng.random(4)
        best = max(np.dot(c, prices) for c in product(range(6), repeat=4) if np.dot(c, sizes) <= 100)
        found = packing.best_filling(prices, sizes, 100)
        assert found @ sizes <= 100 and np.isclose(found @ prices, best)


def test_other_tokenizers_are_run_as_they_are(tokenizer_path):
    text = "some  words, e's\n\tand ünïts 123"
    tokenizer = open(tokenizer_path, encoding="utf-8").read()
    fast, plain = packing.WordEncoder(tokenizer), packing.WordEncoder(tokenizer.replace('"normalizer":null', '"normalizer":{"type":"NFC"}').replace('"normalizer": null', '"normalizer": {"type": "NFC"}'))
    assert fast.encode_words.__code__ is not plain.encode_words.__code__
    assert fast.encode([text, text])[0].tolist() == plain.encode([text, text])[0].tolist()
