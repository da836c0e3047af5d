import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from helpers import clashing, documents
from rowkeep.llm.components import connected_components
from rowkeep.llm.neardup import SLOTS, near_duplicates, signatures

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def brute(docs, least=0.8):
    """Groups by the similarity of all pairs that share a shingle."""
    sets = {}
    for i, text in docs.items():
        w = WORD.findall((text or "").lower().encode())
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else {text or ""}
    holders = defaultdict(list)
    for i, own in sets.items():
        for s in own:
            holders[s].append(i)
    shared = Counter(pair for own in holders.values() for pair in combinations(sorted(own), 2))
    parent = {i: i for i in docs}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for (a, b), both in shared.items():
        if both >= least * (len(sets[a]) + len(sets[b]) - both) - 1e-9:
            low, high = sorted((top(a), top(b)))
            parent[high] = low
    return {i: top(i) for i in docs}


def read(df):
    return {r["doc_id"]: r["group_id"] for r in df.collect()}


def test_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert read(near_duplicates(docs)) == brute({r["doc_id"]: r["text"] for r in docs.collect()})


@pytest.fixture(scope="module")
def edited():
    """A made-up text, and hundreds of copies each with a few words of its own."""
    rng = random.Random(7)
    base = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    out = [" ".join(base)]
    for i in range(400):
        own = list(base)
        for at in (20, 60, 100)[: 1 + i % 3]:
            own[at + rng.randrange(15)] = f"x{i}y{at}"
        out.append(" ".join(own))
    return out


def test_a_large_group_joined_by_its_original(spark, edited):
    other = ["common line of five words and more " + " ".join(f"z{i}z{j}" for j in range(30)) for i in range(300)]
    texts = edited[1:200] + edited[:1] + edited[200:] + other
    assert read(near_duplicates(documents(spark, texts))) == brute(dict(enumerate(texts)))


def test_a_large_family_without_its_original(spark):
    """Made-up variants of a text that is not among them: few of them are near one another."""
    rng = np.random.default_rng(5)
    n, length = 2000, 150
    texts, kept = [], np.ones((n, length - 4), np.float32)
    for i in range(n):
        own = [f"w{k}" for k in range(length)]
        for at in rng.choice(length, 3, replace=False):
            own[at] = f"x{i}y{at}"
            kept[i, max(0, at - 4) : at + 1] = 0
        texts.append(" ".join(own))
    both = kept @ kept.T
    near = both >= 0.8 * (2 * (length - 4) - both) - 1e-9
    want = np.arange(n)
    while True:
        lower = np.where(near, want, n).min(axis=1)
        if (lower == want).all():
            break
        want = lower
    assert 1 < len(set(want.tolist())) < n
    assert read(near_duplicates(documents(spark, texts))) == dict(enumerate(want.tolist()))


def test_odd_texts(spark):
    texts = [None, "", "!!!", "???", "!!!", "one", "ONE!", "one two", "x " * 20_000, "x " * 30_000]
    got = read(near_duplicates(clashing(documents(spark, texts), "bucket", "group_id")))
    assert got == {0: 0, 1: 0, 2: 2, 3: 3, 4: 2, 5: 5, 6: 5, 7: 7, 8: 8, 9: 8}
    assert near_duplicates(documents(spark, ["x"]).where("false")).count() == 0


def test_a_passage_repeated_in_one_of_two_texts(spark):
    """Made-up pairs that are near by their sets of shingles, but not if repeats counted."""
    texts = []
    for i in range(20):
        shared = " ".join(f"w{i}k{k}" for k in range(304))
        passage = " ".join(f"p{i}k{k}" for k in range(56))
        texts += [shared, " ".join([shared] + [passage] * 20)]
    assert read(near_duplicates(documents(spark, texts))) == brute(dict(enumerate(texts))) == {i: i - i % 2 for i in range(40)}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    ids = rng.integers(1, 1 << 62, 300, dtype=np.uint64)
    weights = np.ones(300)
    agree = []
    for _ in range(40):
        ids = rng.permutation(ids) + np.uint64(1)
        both = signatures(np.concatenate([ids[:200], ids[50:250]]), np.concatenate([weights[:200], weights[50:250]]), np.repeat([0, 1], 200), 2)
        agree.append((both[0] == both[1]).mean())
    assert both.shape == (2, SLOTS)
    assert abs(np.mean(agree) - 150 / 250) < 0.03


def test_components(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(60)]
    pairs = chain + [(100, 200 + i) for i in range(50)] + [(500, 500), (None, 3)] + [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    want = {}
    for a, b in pairs:
        if a is not None and a != b:
            want.setdefault(a, {a})
            want.setdefault(b, {b})
            merged = want[a] | want[b]
            for x in merged:
                want[x] = merged
    assert got == {x: min(own) for x, own in want.items()}
