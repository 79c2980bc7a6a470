"""The filter audit against counting every order by hand. All texts are made up."""

from itertools import permutations
import random
import re

from pyspark.sql import functions as F

from featherlake.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failing(row, rows):
    text = row[1] or ""
    words = WORD.findall(text)
    return {letter for letter, bad in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
        "E": row[0] is not None and any(r[0] is not None and r[0] < row[0] and (r[1] or "") == text for r in rows),
    }.items() if bad}


def by_hand(rows, labels):
    out = {}
    fails = [(row, failing(row, rows)) for row in rows]
    for part in {r[2] or "" for r in rows}:
        own = [(r, f) for r, f in fails if (r[2] or "") == part]
        removed_ever = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if letter in x[1]]
                left = [x for x in left if letter not in x[1]]
                removed_ever[letter] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in f for _, f in own) - len(gone), sum(f == {letter} for _, f in own),
                    sum(labels.get(r[0], (0, 0))[0] == 1 for r, _ in gone), sum(labels.get(r[0], (0, 0))[1] == 1 for r, _ in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_ever[order[step - 1]])
    return out


def test_audit_equals_counting_by_hand(spark):
    rng = random.Random(4)
    texts = [None, "", " \t", "É" * 50 + "AB", "A|b " * 300]
    for _ in range(60):
        words = [rng.choice(["w", "W", "ß"]) + str(rng.randrange(rng.choice([20, 900]))) for _ in range(rng.choice([150, 260]))]
        texts.append(" ".join(words) + rng.choice(["", "", " #", " Q" * 9]))
    rows = [(i, t, rng.choice(["en", "de", None])) for i, t in enumerate(texts + texts[::3])]
    rows += [rows[7], (None, texts[9], "en"), (None, "", "en")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 80, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("mask", F.lit(1))
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    losses = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    got = filter_audit.audit_documents(docs, table, losses)
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                           "good_lost", "toxic_lost", "shapley"]
    found = {tuple(r[:3]): list(r[3:]) for r in got.collect()}
    assert found == by_hand(rows, labels) and len(found) == 3 * 120 * 5
    assert filter_audit.audit_documents(docs.limit(0), table, losses).count() == 0


def test_swaps_visit_every_order_once():
    order, seen = list("abcde"), {"abcde"}
    for at in filter_audit.neighbour_swaps(5):
        order[at], order[at + 1] = order[at + 1], order[at]
        seen.add("".join(order))
    assert len(seen) == 120 == len(filter_audit.neighbour_swaps(5)) + 1
