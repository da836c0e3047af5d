"""Jobs of this package over a folder of tables: each takes (spark, folder) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeep.llm import bpe, contamination, language, lines, neardup, nearest, passages, quality, sharding, warc, whitening
from rowkeep.sources.outputs import run_dir

SHARDS = 8
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document lie in strings of 400 bytes that occur elsewhere too."""
    left = passages.repeated_strings(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), _sha256(F.col("kept")).alias("kept_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's token ids and decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return encoded.select("doc_id", "n_tokens", _sha256(F.col("token_ids")).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near equal bytes, tokens and rows, with each document's place."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"), SHARDS)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = docs.withColumn("held_out", held_out)
    model = language.fit(docs.where(~F.col("held_out")))
    return language.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For each fiftieth vector, the five others with the highest inner product."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and list what the archives hold."""
    path = run_dir(spark, "page-archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.archived_pages(spark, path)


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document because others repeat them, and a digest of the rest."""
    left = lines.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return neardup.near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return contamination.find_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id", F.inline("leaks"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest whitened components of every vector, in units of 1/1024."""
    scaled = F.transform("embedding", lambda c: c.cast("double") * 1024)
    # What 64 bits do not hold counts as not finite.
    whole = F.transform(scaled, lambda c: F.when(F.abs(c) < 2.0**62, F.floor(c) + 100_000))
    vectors = read_table(spark, folder, "embeddings").select("vec_id", whole.alias("vector"))
    model = whitening.fit(vectors)
    found = whitening.whiten(vectors, model)
    error = whitening.identity_error(found, len(model.components))
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    each = found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", F.get(explained, F.col("at")).cast("double").alias("explained"), F.lit(error).alias("identity_error"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth keeping, by their own text and by what their source repeats."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return quality.judge(docs, host="source").drop("text", "source")


# Stages of the corpus pipeline: (spark, docs, folder) to the documents that stay.


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are like no language learned from the labelled ones."""
    found = language.identify(docs, language.fit(docs))
    return found.where(~F.col("lang_rejected")).select(*docs.columns)


def keep_first_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop repeated lines, and documents of which nothing is left."""
    left = lines.drop_repeated_lines(docs)
    some = (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    return left.where(some).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Of fully repeated rows one stays. Rows with a null doc_id are in no group and all stay.
    """
    groups = neardup.near_duplicates(docs).where("doc_id = group_id").select("doc_id").distinct()
    firsts = docs.join(groups, "doc_id", "left_semi").select(*docs.columns).distinct()
    return firsts.union(docs.where(F.col("doc_id").isNull()))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, little-endian 32-bit integers in a binary column."""
    encoded = bpe.encode_texts(docs.select("doc_id", "text", "lang", "source"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), decode=False)
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids")
