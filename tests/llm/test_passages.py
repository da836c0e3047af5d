import random
from collections import Counter

from helpers import clashing, documents
from rowkeep.llm.passages import repeated_strings


def brute(docs, length):
    texts = {i: (t or "").encode() for i, t in docs.items()}
    seen = Counter(t[p : p + length] for t in texts.values() for p in range(len(t) - length + 1))
    out = {}
    for i, t in texts.items():
        gone = [False] * len(t)
        end = 0
        for p in range(len(t) - length + 1):
            if seen[t[p : p + length]] > 1:
                for q in range(max(p, end), p + length):
                    gone[q] = True
                end = p + length
        out[i] = (len(t), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)), bytes(c for c, g in zip(t, gone) if not g))
    return out


def read(df):
    return {r["doc_id"]: (r["n_bytes"], sum(s["end"] - s["start"] for s in r["removed"]), len(r["removed"]), bytes(r["kept"])) for r in df.collect()}


def test_documents(spark, data_root):
    for folder in ("sf0.001", "odd"):
        docs = spark.read.parquet(str(data_root / folder / "documents.parquet")).where("length(text) < 8000 or text is null").limit(400)
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        assert read(repeated_strings(docs)) == brute({r["doc_id"]: r["text"] for r in docs.collect()}, 400)


def test_passages_that_overlap_repeat_and_run_on(spark):
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("abcé ") for _ in range(n))
    common, other = word(70), word(45)
    texts = [None, "", "a" * 39, "a" * 40, "a" * 41, "ab" * 60, "abcdefg" * 30, common, common[:39], common[5:45]]
    texts += [word(rng.randrange(30)) + common[rng.randrange(20) : 40 + rng.randrange(30)] + word(rng.randrange(30)) for _ in range(80)]
    texts += [word(9) + common + other + word(9), other + common, common + common, word(3000)]
    docs = clashing(documents(spark, texts), "kept", "first")
    assert read(repeated_strings(docs, length=40, anchor=20)) == brute(dict(enumerate(texts)), 40)
    assert repeated_strings(documents(spark, ["x"]).where("false")).count() == 0
