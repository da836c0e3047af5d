import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import clashing, documents
from rowkeep.llm.quality import judge

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = " \t\n\x0b\x0c\r"


def statistics(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def form(line):
    return re.sub("[0-9]", "0", line.strip(SPACE).lower())


def brute(rows, most_texts, most_share):
    """rows of (doc_id, text, host) to doc_id: (statistics, base_failed, kept, text left)."""
    holders, texts = defaultdict(set), defaultdict(set)
    for _, text, host in rows:
        for line in filter(None, map(form, (text or "").split("\n"))):
            holders[host, line].add(text)
            texts[host].add(text)
    out = {}
    for doc, text, host in rows:
        counts = statistics(text)
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        lines = (text or "").split("\n")
        common = [host is not None and len(holders[host, form(x)]) > max(most_texts, most_share * len(texts[host])) for x in lines]
        total, removed = sum(len(form(x)) for x in lines), sum(len(form(x)) for x, c in zip(lines, common) if c)
        left = "\n".join(x for x, c in zip(lines, common) if not c) if any(common) else text
        out[doc] = (counts, failed, not failed and removed <= total / 2, left)
    return out


def read(df):
    return {r["doc_id"]: ((r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]), r["base_failed"], r["kept"], r["text"]) for r in df.collect()}


def test_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source")
    got = read(judge(docs, "source", most_texts=2, most_share=0.05))
    assert got == brute([tuple(r) for r in docs.collect()], 2, 0.05)


def own(i, words=60):
    return " ".join(f"w{i}x{k}" for k in range(words))


@pytest.mark.parametrize("share", [0.01, 0.9])
def test_a_host_s_common_lines(spark, share):
    # Made up: a footer with a running number, on pages with much and with little of their own.
    footer = " ".join(f"footer{k}" for k in range(50))
    texts = [f"{own(i)}\n{own(-i)}\n {footer.upper()} page {i + 10}" for i in range(1, 13)]
    texts += [f"{footer} Page 77\nshort\r", *[own("copied")] * 30, None, "", "\n\n", "one two three " * 40, "z" * 300_000 + " a" * 60]
    docs = clashing(documents(spark, texts), "n_words", "total", "lines", "kept")
    got = judge(docs, "source", most_share=share)
    assert read(got) == brute([(i, t, "src") for i, t in enumerate(texts)], 10, share)
    assert {"total", "lines"} <= set(got.columns)
    assert read(got)[12][2] == (share == 0.9) and read(got)[13][2]
    alone = judge(docs.withColumn("source", F.lit(None).cast("string")), "source")
    assert read(alone) == brute([(i, t, None) for i, t in enumerate(texts)], 10, 0.01)


def test_repeated_rows_and_no_documents(spark):
    docs = documents(spark, [own(1), "few words"])
    assert sorted(r["kept"] for r in judge(docs.union(docs), "source").collect()) == [False, False, True, True]
    assert judge(docs.where("false"), "source").count() == 0
