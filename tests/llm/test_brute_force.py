"""Operators against plain versions written here, on small rows. All texts, addresses and credentials
are made up."""

from collections import Counter, defaultdict
import hashlib
import math
import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F
import pytest

from featherlake.llm import context_tree, repetition, secrets, url_filter

BLANKS = " \t\n\x0b\x0c\r"


def split(text):
    """Words between blanks, without the further blanks that str.split() knows."""
    words = [""]
    for c in text or "":
        words[-1:] = [words[-1], ""] if c in BLANKS else [words[-1] + c]
    return [w for w in words if w]


def test_code_lengths_equal_a_tree_of_dictionaries(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["ab", "Abc", "b", "ca", "é"]) for _ in range(rng.randrange(9))) for _ in range(30)]
    train = [i % 3 != 0 for i in range(len(texts))]
    lower = [[w.replace("A", "a") for w in split(t)] for t in texts]
    depth, counts, longer = context_tree.DEPTH, defaultdict(lambda: [0, 0]), defaultdict(set)

    def decisions(words):
        data = b"\n" * depth + " ".join(words).encode() + b"\n"
        for at in range(depth, len(data)):
            before = data[at - depth:at][::-1]  # nearest first
            for bit in range(8):
                yield before, (1 << bit) | (data[at] >> (8 - bit)), (data[at] >> (7 - bit)) & 1

    for words, learn in zip(lower, train):
        for before, decision, one in decisions(words) if learn else ():
            for size in range(depth + 1):
                counts[before[:size], decision][one] += 1
                if size < depth:
                    longer[before[:size], decision].add(before[:size + 1])

    def estimate(node):
        a, b = counts.get(node, (0, 0))
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def shares(node):
        """Log of half the node's own estimate, and of half its longer contexts' product."""
        return (math.log(0.5) + estimate(node),
                math.log(0.5) + sum(weighted((context, node[1])) for context in longer.get(node, ())))

    def weighted(node):
        return estimate(node) if len(node[0]) == depth else np.logaddexp(*shares(node))

    def chance(before, decision, one, size=0):
        node = (before[:size], decision)
        seen = counts.get(node, (0, 0))
        here = (seen[one] + 0.5) / (sum(seen) + 1)
        if size == depth:
            return here
        own, below = shares(node)
        share = 1 / (1 + math.exp(below - own))
        return share * here + (1 - share) * chance(before, decision, one, size + 1)

    tokens = Counter(t for words, learn in zip(lower, train) if learn for t in [*words, None])
    docs = spark.createDataFrame([(i, t, learn) for i, (t, learn) in enumerate(zip(texts, train))],
                                 "doc_id long, text string, learn boolean")
    for r in context_tree.score_texts(docs, F.col("learn")).collect():
        words = lower[r.doc_id]
        assert r.score == pytest.approx(sum(math.log10(chance(*d)) for d in decisions(words)), rel=1e-6)
        assert (r.n_tokens, r.train_tokens) == (len(words) + 1, tokens.total())
        assert r.n_known == sum(t in tokens for t in [*words, None])
        assert r.base_score == pytest.approx(sum(
            math.log10((tokens[t] + 1) / (tokens.total() + len(tokens) + 1)) for t in [*words, None]))


def test_repetition_verdicts_equal_pairwise_comparison(spark):
    rng = random.Random(2)
    passage = " ".join(f"passage{i}" for i in range(12))
    texts = [None, "", " \n\t", "a\xa0b # c"]
    for i in range(80):
        words = [rng.choice("abcdefghij") + str(rng.randrange(1 + i * 8)) + rng.choice(["", "", "#", "é|"]) for _ in range(i * 2)]
        words[len(words) // 2:len(words) // 2] = [passage] * (i % 4 // 2)
        texts.append("".join(w + rng.choice([" ", "  ", "\n", "\r\n", "\n\n"]) for w in words + [passage] * (i % 2)))
    texts += ["same line\n" * 3 + " same line\n" + " ".join(f"x{i}" for i in range(40))]
    got = {r.doc_id: r for r in repetition.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words, r = split(text), got[i]

        def inside(length):
            """Places of words in runs of ``length`` words that occur twice."""
            runs = Counter(tuple(words[a:a + length]) for a in range(len(words) - length + 1))
            return {a + k for a in range(len(words) - length + 1) if runs[tuple(words[a:a + length])] > 1 for k in range(length)}

        longest = next((n for n in range(len(words), 0, -1) if inside(n)), 0)
        size = lambda places: sum(len(words[k].encode()) for k in places)
        share = size(inside(repetition.MIN_REPEAT)) / max(1, size(range(len(words))))
        lines = [line for line in (text or "").split("\n") if split(line)]
        failed = len(words) < 10 or 100 * len(inside(5)) > 20 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols) == (
            len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(inside(5)))
        assert r.longest_repeat == longest and r.covered == pytest.approx(share)
        assert (r.base_failed, r.kept) == (
            failed, not failed and share <= repetition.MAX_COVERED and longest <= repetition.MAX_REPEAT)
    assert any(not r.kept and not r.base_failed for r in got.values()) and any(r.kept for r in got.values())


def scan(text):
    """Basic secrets, found character by character."""
    found, letters = [], "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    digits, small = "0123456789", letters.lower()

    def run(at, allowed):
        end = at
        while end < len(text) and text[end] in allowed:
            end += 1
        return end

    at = 0
    while at < len(text):
        word = next((w for w in ("password", "passwd", "secret", "token", "api_key", "apikey")
                     if len(text[at:at + len(w)]) == len(w) and text[at:at + len(w)].translate(
                         str.maketrans(letters, small)) == w), None)
        end = at
        if word:
            k = at + len(word)
            k += text[k:k + 1] in ('"', "'") and k < len(text)
            k = run(k, " ")
            if text[k:k + 1] in (":", "=") and k < len(text):
                k = run(k + 1, " ")
                k += text[k:k + 1] in ('"', "'") and k < len(text)
                end = run(k, letters + small + digits + "+/_.=-")
                if end - k >= 6:
                    found.append((at, 0, end))
                end = end if end > k else at
        at = max(at + 1, end)
    at = 0
    while (at := text.find("AKIA", at)) >= 0:
        end = run(at + 4, letters + digits)
        if end - at >= 20:
            found.append((at, 1, end))
        at = end if end > at + 4 else at + 1
    at = 0
    while at < len(text):
        end = run(at, digits + "abcdef")
        if end - at >= 24:
            found.append((at, 2, end))
        at = max(at + 1, end)
    return sorted(found)


def test_secret_digests_equal_a_scan_by_character(spark):
    rng = random.Random(3)
    bits = ["password", "PassWd", "api_key", "apiKEY", "secret", "token", "ſecret", '"', "'", " ", "  ", ":", "=", "==", "é", "\n",
            "x", "abc12", "abcdef", "A+/_.-=9", "AKIA", "AKIAAKIA", "A1B2C3D4E5F6G7H8", "AK", "0123456789abcdef", "deadbeef", "G", "𝄞"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(60))) for _ in range(400)] + [None, ""]
    texts += [f'{rng.choice(["token", "Secret", "apikey"])}{rng.choice(["", chr(34)])} {rng.choice(":=")} "{"k" * n}"' for n in range(4, 9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    totals = Counter()
    for r in secrets.document_secrets(docs, secrets.new_ledger(spark)).collect():
        found = scan(texts[r.doc_id] or "")
        line = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in found)
        kinds = Counter(kind for _, kind, _ in found)
        assert (r.n_assign, r.n_access, r.n_hex) == (kinds[0], kinds[1], kinds[2]), texts[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(line.encode()).hexdigest()
        totals += kinds
    assert min(totals[k] for k in range(3)) > 20


RULES = [("allow", "org/"), ("block", "b.org/es/"), ("block", "b.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def test_url_rules_equal_a_search_through_all_of_them(spark):
    rng = random.Random(4)
    urls = [None, "", "b.org/es/", "x://", "://com/de/"]
    for _ in range(400):
        host = "".join(rng.choice(["a.", "B.", "ab."]) for _ in range(rng.randrange(3))) + rng.choice(["org", "ORG", "com", "b.org", "net", "xorg", ""])
        urls.append(rng.choice(["http://", "x://", "a://b://", "//"]) + host + rng.choice(
            ["", "/", "/es/", "/es", "/en/12?q", "/en/2", "/fr/#://", "/de/x", "?/de/", "#/fr/", "/de/\n/es/"]))
    labelled = spark.createDataFrame([("http://ab.net/", 0), ("http://zz.net/", 1)], "url string, blocked int")
    got = {r.page_id: r for r in url_filter.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), labelled, RULES).collect()}
    seen = set()
    for i, url in enumerate(urls):
        rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
        cut = lambda t, marks: min([t.find(m) for m in marks if m in t] + [len(t)])
        host, path = rest[:cut(rest, "/?#")].lower(), rest[cut(rest, "/?#"):]
        path = path[:cut(path, "?#")]
        fits = [(len(rule), rule, verdict) for verdict, rule in RULES
                if ("." + host).endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
        r, (_, rule, verdict) = got[i], max(fits, default=(0, None, None))
        assert (r.host, r.path, r.rule) == (host, path, rule), url
        assert r.verdict == (verdict or ("block" if r.score >= 0.5 else "allow"))
        seen.add(rule)
    assert len(seen) == len(RULES) + 1


def test_url_model_fits_without_a_dense_matrix():
    rng = random.Random(5)
    kinds = [rng.randrange(2) for _ in range(4000)]
    name = lambda bad: "".join(rng.choice("aeiou" if bad else "bcdfgk") + rng.choice("rstlnm") for _ in range(6))
    hosts, paths = [name(k) + ".test" for k in kinds], [f"/{rng.randrange(10 ** 9)}" for _ in kinds]
    tracemalloc.start()
    weights, bias = url_filter.fit(hosts, paths, kinds)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40_000_000  # ten kilobytes a URL, whatever the number of different n-grams
    said = [bias + weights[url_filter.buckets(name(k) + ".test", "/1")].sum() > 0 for k in (0, 1) * 200]
    assert np.mean([s == bool(k) for s, k in zip(said, (0, 1) * 200)]) > 0.95
