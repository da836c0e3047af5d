from pyspark.sql import functions as F

from helpers import clashing, documents
from rowkeep.llm import language


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).withColumn("part", F.col("doc_id") % 4)
    model = language.fit(docs.where("part <> 2"))
    got = language.identify(docs.where("part = 2"), model).where("lang is not null and text is not null").collect()
    right = sum(r["lang"] == r["lang_pred"] for r in got)
    assert right / len(got) > 0.95
    assert all(0 <= r["lang_score"] <= 1 for r in got)
    assert sum(r["lang_rejected"] for r in got) / len(got) < 0.02


def test_odd_texts(spark, data_root):
    model = language.fit(spark.read.parquet(str(data_root / "odd" / "documents.parquet")))
    # Made up: texts without letters, a single letter, and a script that no label has.
    texts = [None, "", "123 !?", "a", "the " * 50000, "язык " * 20]
    got = {r["doc_id"]: r for r in language.identify(clashing(documents(spark, texts), "lang_pred"), model).collect()}
    assert [got[i]["lang_pred"] == "und" for i in range(6)] == [True, True, True, False, False, False]
    assert [got[i]["lang_rejected"] for i in (0, 1, 2, 5)] == [True] * 4
    assert language.identify(documents(spark, ["x"]).where("false"), model).count() == 0


def test_a_language_of_many_copies_is_learned(spark):
    """Made-up labels: nearly all rows of one language are copies, and one has no text of its own."""
    copies = spark.range(200_000).select(F.lit("zzz yyy xxx").alias("text"), F.lit("copied").alias("lang"))
    rows = [(f"qqq{i} www{i} vvv", "copied") for i in range(300)] + [(f"the house {i}", "plain") for i in range(50)] + [("the house 1", "shared")]
    model = language.fit(copies.union(spark.createDataFrame(rows, "text string, lang string")))
    assert set(model.languages) == {"copied", "plain", "shared"}
    got = language.identify(documents(spark, ["qqq www vvv", "zzz yyy xxx"]), model).collect()
    assert [(r["lang_pred"], r["lang_rejected"]) for r in got] == [("copied", False)] * 2


def test_short_texts_with_letters_are_kept(spark, data_root):
    model = language.fit(spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")))
    # Made up: documents of one short word, and one without letters.
    texts = ["A.", "De.", "Ereaea.", "Thlyntsh.", "7."]
    got = {r["doc_id"]: r["lang_rejected"] for r in language.identify(documents(spark, texts), model).collect()}
    assert got == {0: False, 1: False, 2: False, 3: False, 4: True}


def test_without_labels(spark):
    none = documents(spark, ["some text", "7"]).withColumn("lang", F.lit(None).cast("string"))
    for labelled in (none, none.where("false")):
        got = language.identify(none, language.fit(labelled)).orderBy("doc_id").collect()
        assert [(r["lang_pred"], r["lang_score"], r["lang_rejected"]) for r in got] == [("und", 0.0, False), ("und", 0.0, True)]
