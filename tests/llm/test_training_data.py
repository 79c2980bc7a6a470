"""Training-data operators against brute force, exact round trips and held-out accuracy, on small
rows that the tests build. All texts, addresses and credentials here are made up."""

from collections import Counter
import math
import os
import random

import numpy as np
from pyspark.sql import functions as F
import pytest

from featherlake.llm import (context_tree, mixing, neighbours, pieces, quotations, repetition, secrets, simhash,
                             toxicity, url_filter)

ODD = [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "one", "b"), (4, "one", "b"), (None, "two words", "b"),
       (5, "é▁  ß\r\n" + "long " * 20000, "a")]
SCHEMA = "doc_id long, text string, source string"


def words(rng, n, kinds=200):
    return " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))


@pytest.fixture
def odd(spark):
    """Nulls, blanks, repeated rows, a long text, and columns named like those operators add."""
    return spark.createDataFrame(ODD, SCHEMA).withColumns(
        {c: F.lit(0) for c in ("id", "score", "spans", "blob", "size", "train", "row", "key", "component_id")})


OPERATORS = {
    "near_duplicates": simhash.near_duplicates,
    "one_per_group": simhash.one_per_group,
    "secrets": lambda d: secrets.scan_versions(d, secrets.new_ledger(d.sparkSession), "doc_id"),
    "redacted": lambda d: secrets.redacted(d, secrets.new_ledger(d.sparkSession)),
    "mix": mixing.mix,
    "mixed": mixing.mixed,
    "repetition": repetition.judge,
    "pieces": lambda d: pieces.encode_texts(d, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")),
    "code_lengths": lambda d: context_tree.score_texts(d, F.col("doc_id") > 0),
    "toxicity": lambda d: toxicity.score_documents(d, d.select("doc_id", F.lit(0).alias("toxic"))),
    "conversations": lambda d: quotations.conversations(d, "doc_id"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(odd, name):
    result = OPERATORS[name](odd)
    if name not in ("one_per_group", "mixed"):
        assert result.count() == len(ODD)
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [words(rng, 120) for _ in range(60)]
    texts += [t + " more" for t in texts[:30]] + texts[:10] + [t + " more still" for t in texts[:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    group = {i: i for i in got}
    for _ in got:
        for i in got:
            group[i] = min(group[j] for j in got if (got[i][0] ^ got[j][0]).bit_count() <= 4)
    assert {i: c for i, (_, c) in got.items()} == group
    assert len(set(group.values())) < len(texts) - 20


def test_one_row_of_each_group_without_unique_ids(spark):
    rng = random.Random(8)
    texts = [words(rng, 120) for _ in range(12)]
    rows = [(None, t) for t in texts[:6]] + [(7, t) for t in texts[6:]]  # different texts, no id or the same
    rows += [(None, texts[0]), (7, texts[6]), (None, texts[7]), (3, texts[8]), (9, texts[1])]  # copies of some
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.text: r.doc_id for r in kept} == {t: None if i < 6 else 7 for i, t in enumerate(texts)} | {
        texts[8]: 3, texts[1]: 9}
    assert len(kept) == len(texts)


def test_large_cells_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 8)
    prints = spark.createDataFrame([(i, i) for i in range(64)], "id long, fp long")  # all within six low bits
    links = {frozenset(x) for x in simhash.near_links(prints, 1).collect()}
    reached, before = {0}, set()
    while reached != before:
        before = set(reached)
        reached |= {i for link in links if link & reached for i in link}
    assert reached == set(range(64))


def test_cells_of_a_small_table_are_not_broadcast(spark):
    links = simhash.near_links(spark.range(100).select("id", F.xxhash64("id").alias("fp")), 4)
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fingerprints_of_a_small_table_are_not_broadcast(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    plan = simhash.near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") >= 3 and "Broadcast" not in plan


def test_ledger_reads_only_what_a_rule_has_not_seen(spark):
    ledger = secrets.new_ledger(spark)
    one = spark.createDataFrame([("a.py", "token = 'abcdef123'"), ("b.py", "token = 'abcdef123'"), ("c.py", "x")],
                                "path string, text string")
    found = {r.path: [tuple(s) for s in r.spans] for r in secrets.scan_versions(one, ledger).collect()}
    assert found == {"a.py": [("assign", 0, 18)], "b.py": [("assign", 0, 18)], "c.py": []}
    read = lambda: spark.read.schema(secrets.LEDGER_SCHEMA).parquet(ledger).count()
    assert read() == 2
    secrets.scan_versions(one, ledger)
    assert read() == 2
    newer = secrets.RULES | {"hex": (2, secrets.RULES["hex"][1])}
    secrets.scan_versions(one, ledger, rules=newer)
    assert Counter(len(r.rules) for r in spark.read.schema(secrets.LEDGER_SCHEMA).parquet(ledger).collect()) == {
        len(newer): 2, 1: 2}
    clean = secrets.redacted(one, ledger, "path").where("path = 'a.py'").first()
    assert clean.text == "[SECRET]'"


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, words(rng, rng.randrange(1, 400)), f"s{i % 4}") for i in range(2000)], SCHEMA)
    got = mixing.document_mix(docs).join(docs.select("doc_id", "source"), "doc_id")
    for r in got.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) < 0.01 * r.target
    assert got.where("taken > 3 * size").count() == 0
    assert mixing.fill_targets({"a": 10, "b": 100}, {"a": 5, "b": 1}, 110) == {"a": 30.0, "b": 80.0}


def test_rates_tilt_by_length_and_need_no_ids(spark):
    """Rates against the balance solved here by bisection; half of the rows have no id."""
    rng = random.Random(5)
    rows = [(None if i % 2 else i, words(rng, rng.randrange(1, 900) if i % 9 else 0), rng.choice(["a", "b", "b", "c", None]))
            for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    sizes = {}
    for _, text, source in rows:
        sizes.setdefault(source, []).append(len(text.split()))
    ranked = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = mixing.fill_targets({s: sum(n) for s, n in sizes.items()}, dict(zip(ranked, [5.0, 2.0, 1.0, 5.0])),
                                  sum(map(sum, sizes.values())))
    taken = {}
    for _, text, source in mixing.mixed(docs).collect():
        taken[source] = taken.get(source, 0) + len(text.split())
    for source in sizes:
        assert abs(taken[source] - targets[source]) < 0.01 * targets[source]
    got = {(r.source_size, r.size): r.rate for r in mixing.mix(docs).where("size > 0").collect()}
    for source, held in sizes.items():
        low, high = -9.0, 9.0
        for _ in range(80):
            b = (low + high) / 2
            rates = {n: min(3.0, math.exp(min(2.0, b * n))) if n else 0.0 for n in held}
            low, high = (b, high) if sum(n * rates[n] for n in held) < targets[source] else (low, b)
        assert all(math.isclose(got[sum(held), n], rates[n], rel_tol=1e-3) for n in held if n)


@pytest.mark.parametrize("name", ["one_per_group", "redacted", "mixed"])
def test_stages_keep_columns_of_any_name(spark, name):
    docs = spark.createDataFrame([(i, f"text number {i} password=hunter{i}23 " * 9, "s") for i in range(30)], SCHEMA)  # made up
    clash = {c: F.col("doc_id") * 2 for c in ("_blob", "_content", "_kept", "_id", "_copies", "row", "blob", "content", "spans",
                                            "copies", "size", "rate", "key", "part", "id", "a.b")}
    got = OPERATORS[name](docs.withColumns(clash))
    assert got.columns == [*docs.columns, *clash]
    assert all(r[c] == 2 * r.doc_id for r in got.collect() for c in clash)


def test_repeats_equal_brute_force():
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randrange(30))) for _ in range(60)]
    found = repetition.measure([t.encode() for t in texts])
    for i, w in enumerate(t.split() for t in texts):
        same = lambda a, b: next((k for k in range(len(w)) if max(a, b) + k >= len(w) or w[a + k] != w[b + k]), 0)
        longest = [max((same(a, b) for b in range(len(w)) if b != a), default=0) for a in range(len(w))]
        assert found["longest_repeat"][i] == max(longest, default=0)
        assert found["n_repeat_words"][i] == len({a + k for a, n in enumerate(longest) if n >= 5 for k in range(5)})


def test_pieces_equal_all_segmentations():
    segmenter = pieces.Segmenter(pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    for text in ("the anea", " x ", "▁odd▁", "a\nb", "naïve 𝄞"):
        ends = [(0, 0.0)]
        scores = []
        edges = [(i + at, j + at, s) for at, word in zip(
            np.cumsum([0] + [len(w) for w in segmenter.split(" " + text)]), segmenter.split(" " + text))
            for i, j, _, s in segmenter.lattice(word)]
        while ends:
            at, score = ends.pop()
            if at == len(text) + 1:
                scores.append(score)
            ends += [(j, score + s) for i, j, s in edges if i == at]
        ids, _, (choices,) = segmenter.encode([text], 4)
        assert [c["score"] for c in choices] == pytest.approx(sorted(scores, reverse=True)[:4])
        assert segmenter.decode(ids.tolist()) == text


def test_pieces_of_several_spaces():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, vocabulary = sentencepiece.SentencePieceProcessor(model_file=path), pieces.Vocabulary.load(path)
    plain = {model.id_to_piece(i).replace("▁", " ") for i in range(model.get_piece_size())
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    assert set(vocabulary.pieces) == plain
    spanning = pieces.Vocabulary(vocabulary.pieces | {"a b": (5, -1.0)}, *list(vars(vocabulary).values())[1:])
    for known in (vocabulary, spanning):
        segmenter = pieces.Segmenter(known)
        assert all(segmenter.split(t) == [t] for t in known.pieces)
        for text in ("a   b", "  if x:\n    y", "a b  ", " " * 20 + "ab  1"):
            whole = " " + text
            best = [[0.0]] + [[] for _ in whole]  # the four best scores of every prefix, over all pieces
            for j in range(1, len(whole) + 1):
                ends = [s + known.pieces[whole[i:j]][1] for i in range(j) if whole[i:j] in known.pieces for s in best[i]]
                if whole[j - 1] not in known.pieces:
                    ends += [s + segmenter.as_bytes(whole[j - 1])[1] for s in best[j - 1]]
                best[j] = sorted(ends, reverse=True)[:4]
            ids, _, (choices,) = segmenter.encode([text], 4)
            assert [c["score"] for c in choices] == pytest.approx(best[-1])
            if known is vocabulary:
                assert segmenter.decode(ids.tolist()) == text
    assert pieces.Segmenter(vocabulary).encode(["a" + " " * 17 + "b"])[1].tolist() == [3]


def test_code_lengths_form_a_distribution_and_need_no_carried_tables(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, words(rng, 60, 40)) for i in range(60)], "doc_id long, text string")
    train = F.col("doc_id") % 3 != 0
    got = {r.doc_id: r for r in context_tree.score_texts(docs, train).collect()}
    few = {r.doc_id: r for r in context_tree.score_texts(docs, train, carried=5).collect()}
    assert all(math.isclose(got[i].score, few[i].score) and math.isclose(got[i].base_score, few[i].base_score)
               for i in got)
    held = [r for i, r in got.items() if i % 3 == 0]
    assert sum(r.bits_per_byte for r in held) / len(held) < 3  # 40 words of two or three bytes and a blank
    runs = np.array([(97 << 40) | (98 << 32) | b for b in range(256)])
    chances, summary = context_tree.subtree(runs, np.arange(256))
    assert (10 ** context_tree.finish(runs, chances, context_tree.crown(summary))).sum() == pytest.approx(1)


def test_toxicity_finds_held_out_texts():
    rng = random.Random(5)
    spelled = str.maketrans("0123456789", "abcdefghij")  # the model reads letters only
    make = lambda bad: (words(rng, 60, 900).translate(spelled)
                        + (f" {rng.choice(['nastyword', 'vileterm'])}" if bad else ""))
    labels = [int(i % 5 == 0) for i in range(600)]
    score = toxicity.fit([make(y) for y in labels], labels).scorer()
    assert all((score(make(y)) >= 0.5) == y for y in (True, False) * 50)


def test_neighbours_recall_and_exact_scores(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(1500, 8)) + 4 * rng.integers(0, 4, size=(1500, 1))
    x[700:900] = x[700]  # many copies
    table = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    table += [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8)]
    got = neighbours.search(spark.createDataFrame(table, "vec_id long, embedding array<double>"),
                            F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for own, found in got.groupby("query_id"):
        far = np.sqrt(((x - x[own]) ** 2).sum(axis=1))
        far[own] = np.inf
        best = np.lexsort((np.arange(len(x)), far))[:10]
        hits += len(set(best) & set(found.vec_id))
        assert np.allclose(far[found.vec_id], found.score)
    assert len(got) == 150 and hits >= 0.9 * 150


def test_repeated_vectors_take_one_rank(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(60, 4))
    table = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    near = int(np.argsort(((x - x[0]) ** 2).sum(axis=1))[1])
    find = lambda rows: [tuple(r) for r in neighbours.search(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, recall=1.0)
        .orderBy("rank").collect()]
    once = find(table)
    assert len({r[2] for r in once}) == 10
    assert find(table + [table[0]] * 2 + [table[near]] * 15) == once
    # a second, farther vector of a neighbour changes nothing either
    assert find(table + [(near, [float(v) + 0.001 * i for v in x[0] + 2 * (x[near] - x[0])]) for i in range(12)]) == once


def test_url_rules_and_model(spark):
    pages = spark.createDataFrame([(1, "http://A.b.org/x?q"), (2, "https://b.org/bad/1#t"), (3, None), (4, "nothing"),
                                   (5, "http://casino.example/"), (6, "http://garden.example/")], "page_id long, url string")
    labelled = spark.createDataFrame([(f"http://{w}{i}.test/", int(w == "casino")) for w in ("casino", "garden")
                                      for i in range(9)], "url string, blocked int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(
        pages, labelled, [("allow", "org/"), ("block", "b.org/bad/")]).collect()}
    assert got == {1: ("a.b.org", "/x", "org/", "allow"), 2: ("b.org", "/bad/1", "b.org/bad/", "block"),
                   3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
                   5: ("casino.example", "/", None, "block"), 6: ("garden.example", "/", None, "allow")}


def test_quotations_rebuild_a_thread(spark):
    mails = [(1, "Shall we meet?\n\nMonday is fine."), (2, "Yes.\n> Shall we  meet?\n>\n> Monday is fine."),
             (3, "Good.\nAnn wrote:\n> Yes.\n>> Shall we meet?\n>>\n>> Monday is fine."), (4, "> Monday is fine.\nNot for me."),
             (5, "> Never said.\nWhat?")]
    got = {r.message_id: (r.conversation, r.depth, r.answers, r.text) for r in quotations.conversations(
        spark.createDataFrame(mails, "message_id long, text string")).collect()}
    assert got == {1: (1, 0, None, mails[0][1]), 2: (1, 1, 1, "Yes."), 3: (1, 2, 2, "Good."),
                   4: (1, 1, 1, "Not for me."), 5: (5, 0, None, "What?")}


def test_common_turns_stay_in_their_conversation(spark):
    # made-up turns; two conversations take turns, share their third message and quote two levels
    turns = {c: [f"First {c}", f"Second {c}", "Thanks.", f"Fourth {c}", f"Fifth {c}"] for c in (1, 2)}
    mails = [(2 * i + c, "\n".join(m + t for m, t in zip(("", "> ", ">> "), reversed(said[max(0, i - 2):i + 1]))))
             for c, said in turns.items() for i in range(5)]
    mails += [(11, "Thanks."), (12, "Welcome.\n> Thanks.")]
    got = {r.message_id: (r.conversation, r.depth) for r in quotations.conversations(
        spark.createDataFrame(mails, "message_id long, text string")).collect()}
    assert got == {2 * i + c: (c, i) for c in turns for i in range(5)} | {11: (11, 0), 12: (11, 1)}


def test_nearest_earlier_message_across_parts(spark):
    rng = random.Random(7)
    offered = [(rng.choice([1, 1, 1, 2, 3]), rng.randrange(3000)) for _ in range(300)] + [(4, 5)]
    quoted = [(rng.choice([1, 1, 1, 2, 3, 4, 4, 5]), i, 0) for i in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = quotations.nearest_earlier(spark.createDataFrame(offered, "passage long, id long"),
                                         spark.createDataFrame(quoted, "passage long, id long, place int")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    best = {i: max((o for q, o in offered if q == p and o < i), default=None) for p, i, _ in quoted}
    assert sorted((r.id, r.answers) for r in got) == [(i, o) for i, o in best.items() if o is not None]
