import math
import random

import pyarrow as pa
import pytest

from helpers import clashing, documents
from rowkeep.llm.contamination import B, K1, LEAST_SCORE, PART_WORDS, Index, find_leaks
from rowkeep.llm.words import words


def read(df):
    return {(r["doc_id"], leak["item_id"]) for r in df.collect() for leak in r["leaks"]}


def test_every_item_found_in_the_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    items = spark.read.parquet(f"{tables}/benchmark.parquet")
    held = {(d["doc_id"], i["item_id"]) for i in items.collect() if i["text"] for d in docs.collect() if d["text"] and i["text"] in d["text"]}
    got = read(find_leaks(docs, items))
    assert held <= got
    assert len(got - held) <= 0.1 * len(held)


def test_questions_answers_and_odd_items(spark):
    question = "which of these seven rivers is the longest one of all in the north"
    answer = "it is the river that flows past the old mill"
    filler = " ".join(f"filler{i}" for i in range(500))
    long_item = " ".join(f"item{i}" for i in range(900))
    items = [(1, f"{question}\n{answer}"), (2, "ab cd"), (3, None), (None, "x y z"), (4, ""), (5, long_item), (5, long_item)]
    texts = [
        f"{filler} {question.upper()}! {answer}. {filler}",
        f"{filler} {question} {filler}",  # the answer lacks
        f"{filler} {filler} {long_item} {filler}",
        "so AB, cd it is",
        "ab so cd",
        None,
        "",
        "the of in is " * 20_000,
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_leaks(clashing(documents(spark, texts), "found", "leaks"), benchmark)
    assert read(got) == {(0, 1), (2, 5), (3, 2)}
    assert got.count() == len(texts)
    assert read(find_leaks(documents(spark, texts), benchmark.where("false"))) == set()


def test_retrieval_against_scoring_every_item():
    rng = random.Random(6)
    frequent = [f"w{i}" for i in range(40) for _ in range(40 - i)]
    text = lambda n: [rng.choice(frequent) for _ in range(n)]
    items = [text(rng.randint(2, PART_WORDS)) for _ in range(150)]
    texts = [text(rng.randint(0, 90)) + rng.choice(items) + text(rng.randint(0, 90)) for _ in range(60)] + [[], ["other"]]

    half, mean = max(map(len, items)), sum(map(len, items)) / len(items)
    held_by = {w: sum(w in item for item in items) for w in frequent}

    def weights(item):
        own = {}
        for w in set(item):
            n = item.count(w)
            own[w] = math.log(1 + (len(items) - held_by[w] + 0.5) / (held_by[w] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * len(item) / mean))
        return {w: x / sum(own.values()) for w, x in own.items()}

    weighed = [weights(item) for item in items]
    want = []
    for t, body in enumerate(texts):
        for at in range(0, len(body), half):
            passage = set(body[at : at + 2 * half])
            scores = [sum(x for w, x in own.items() if w in passage) for own in weighed]
            want += [(t, i, pytest.approx(score)) for i, score in enumerate(scores) if score >= LEAST_SCORE]
    index = Index([(i, " ".join(item)) for i, item in enumerate(items)])
    (found,) = words(pa.array([" ".join(body) for body in texts]))
    got = sorted(index.retrieve(found))
    assert len(got) > 100 and got == sorted(want, key=lambda x: (x[0], x[1], x[2].expected))
