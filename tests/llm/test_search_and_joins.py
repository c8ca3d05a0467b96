"""Periodic runs, ranked search and the shingle join against brute force, on small made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from roadlens.llm import blocks, near_duplicates, ngram_join as joins
from roadlens.llm.ngram_join import ngram_join
from roadlens.llm.periodic_runs import periodic_runs
from roadlens.llm.ranked_search import search

SCHEMA = "doc_id long, text string, runs string, score double, root int"
WORD, TERM = r"[^ \t-\r]+", r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def table(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 0.5, 0) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return table(spark, [])


def brute_runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(12, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((start, q, length) for (start, length), q in found.items())


def test_runs_against_brute_force(spark, none):
    draw = random.Random(5)
    texts = [(1, None), (2, ""), (3, " \n"), (4, "a " * 11), (5, "a\t" * 12), (5, "é b " * 3000), (None, "x y z " * 5)]
    for i in range(6, 300):
        block = draw.choices(["a", "b", "ü"][:draw.randint(1, 3)], k=draw.randint(1, 25))
        words = block * draw.randint(1, 5) + draw.choices(["a", "b"], k=draw.randint(0, 40))
        if draw.random() < 0.5:
            words += words[-draw.randint(1, 40):]
        texts.append((i, draw.choice([" ", "\n ", "\v"]).join(words)))
    rows = periodic_runs(table(spark, texts)).collect()
    assert len(rows) == len(texts)
    for (i, text), row in zip(texts, rows):
        words = re.findall(WORD, text or "")
        runs = brute_runs(words)
        assert row["doc_id"] == i and [(r["start"], r["period"], r["length"]) for r in row["runs"]] == runs
        gone = {k for start, q, length in runs for k in range(start + q, start + length)}
        assert row["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert periodic_runs(none).count() == 0


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_search(texts, items, best):
    terms = [(i, Counter(re.findall(TERM, small(t)))) for i, t in texts]
    n, total = sum(1 for _, c in terms if c), sum(c.total() for _, c in terms)
    held = Counter(w for _, c in terms for w in c)
    for item, text in items.items():
        scores = []
        for i, c in terms:
            m = 75 + 25 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                        for w in re.findall(TERM, small(text)) if c[w])
            if score and i is not None:
                scores.append((-score, i))
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:best], 1))


def test_search_against_brute_force(spark, none):
    draw = random.Random(8)
    words = [f"w{round(draw.paretovariate(0.6))}" for _ in range(20_000)] + ["É", "Ab-cd", "x_y", "—"]
    texts = [(i, " ".join(draw.choices(words, k=draw.randint(0, 60)))) for i in range(900)]
    texts += [(1000 + i, texts[7][1]) for i in range(60)] + [(2000, None), (2001, ""), (None, texts[7][1]), (2002, " ".join(draw.choices(words, k=30_000)))]
    items = {k: " ".join(draw.choices(words, k=draw.randint(1, 30))) for k in range(40)} | {50: texts[7][1], 51: "", 52: "nowhere", 53: "w1 w1 W2"}
    queries = spark.createDataFrame([*items.items(), (50, items[50]), (54, None), (None, "w1")], "item_id int, text string")
    docs = table(spark, texts).repartition(5)
    for best in (20, 3):
        found = sorted(tuple(r) for r in search(docs, queries, best=best).collect())
        assert found == sorted(brute_search(texts, items, best))
    assert search(none, queries).count() == 0 and search(docs, queries.limit(0)).count() == 0


def edited(draw, words, changes):
    words = list(words)
    for _ in range(changes):
        at = draw.randrange(len(words))
        words[at:at + draw.choice([0, 1, 1])] = [f"n{draw.randrange(10**6)}"] * draw.choice([0, 1, 1])
    return words


def families(draw):
    """Families of edited copies, some large, and texts that share a long common passage."""
    common = [f"c{i}" for i in range(40)]
    texts = []
    for size, length, changes in [(60, 80, 3), (60, 30, 1), (25, 400, 12), (40, 12, 1), (8, 7, 1), (5, 130, 4)]:
        base = [f"v{draw.randrange(10**6)}" for _ in range(length)]
        texts += [edited(draw, base, draw.randint(0, changes)) for _ in range(size)]
    texts += [common + [f"v{draw.randrange(10**6)}" for _ in range(draw.randint(0, 20))] for _ in range(60)]
    draw.shuffle(texts)
    return [(i * 3, " ".join(w)) for i, w in enumerate(texts)]


def smallest_reachable(ids, linked):
    root = {i: i for i in ids}
    for i in ids:
        for j in ids:
            if i < j and root[i] != root[j] and linked(i, j):
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    return root


@pytest.mark.parametrize("common", [3, 10, 10**6])
def test_join_against_brute_force(spark, none, common):
    texts = families(random.Random(common))
    texts += [(5000, texts[0][1].upper()), (5001, None), (5002, " "), (5003, "One two"), (5004, "one\ntwo"), (5005, "É"), (5006, "é")]
    sets = {}
    for i, text in texts:
        words = re.findall(WORD, small(text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    def linked(a, b):
        shared = len(sets[a] & sets[b])
        return 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared) and shared > 0

    root = smallest_reachable(list(sets), linked)
    docs = table(spark, [*texts, texts[3], (None, texts[3][1])])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join(docs, common=common).collect()}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}
    assert ngram_join(none).count() == 0


def test_near_duplicates_against_brute_force(spark):
    """Texts that are clearly similar share a class, clearly different ones don't."""
    texts = families(random.Random(2))
    sets = {i: Counter(zip(*[t.split()[k:] for k in range(5)])) for i, t in texts}

    def likeness(a, b):
        return (sets[a] & sets[b]).total() / max(1, (sets[a] | sets[b]).total())

    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    pairs = [(a, b) for a in sets for b in sets if a < b and likeness(a, b) >= 0.85]
    assert sum(found[a] == found[b] for a, b in pairs) >= 0.99 * len(pairs)
    loose = smallest_reachable(list(sets), lambda a, b: likeness(a, b) >= 0.7)
    assert all(loose[i] == loose[c] for i, c in found.items())


@pytest.mark.parametrize("frequent", [0, 100, 10**9])
def test_shared_weights_of_frequent_and_rare_tokens(monkeypatch, frequent):
    monkeypatch.setattr(blocks, "FREQUENT", frequent)
    monkeypatch.setattr(blocks, "MEETINGS", 50)
    draw = np.random.default_rng(1)
    texts = [np.unique(np.concatenate([[1, 2], draw.integers(3, 300, 40)])) for _ in range(30)]
    rows = np.repeat(np.arange(30), [len(t) for t in texts])
    left, right = np.arange(12), np.arange(12, 30)
    tokens = np.concatenate(texts)
    found = blocks.shared_weights(tokens, 1.0 + tokens % 3, rows, left, right)
    assert found.tolist() == [[sum(1.0 + t % 3 for t in set(texts[a]) & set(texts[b])) for b in right] for a in left]


def test_digests_tell_long_sets_apart():
    draw = np.random.default_rng(2)
    sets = [np.sort(draw.integers(0, 1 << 52, n, dtype=np.uint64)) for n in (5000, 5000, 10)]
    bits, lengths = joins.parities(np.concatenate(sets), np.array([5000, 5000, 10]))
    assert lengths.tolist() == [8192 // 64, 8192 // 64, 1024 // 64]
    apart = np.bitwise_count(bits[:128] ^ bits[128:256]).sum()
    assert 10_000 / 9 < apart <= 10_000


def test_join_of_long_texts_with_digests_of_two_lengths(spark):
    words = [f"w{i}" for i in range(1100)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:1000])), (3, " ".join(words[:700]))]
    found = ngram_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(found) == [(1, 1096, 1), (2, 996, 1), (3, 696, 3)]
