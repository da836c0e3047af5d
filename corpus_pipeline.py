"""Turn raw documents into tokens for training, one stage after another.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with the
columns of ``documents``; the last returns their tokens. ``run`` writes each stage's
result as Parquet and reads it back for the next, so a lost executor costs no earlier
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowkeep.llm import queries
from rowkeep.sources.outputs import run_dir

STAGES = [
    ("language", queries.keep_known_languages),
    ("lines", queries.keep_first_lines),
    ("near_duplicates", queries.keep_one_of_each_group),
    ("decontamination", queries.keep_uncontaminated),
    ("tokens", queries.encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of all documents that every stage keeps."""
    docs = queries.read_table(spark, folder, "documents")
    at = run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{at}/{name}")
        docs = spark.read.parquet(f"{at}/{name}")
    return docs
