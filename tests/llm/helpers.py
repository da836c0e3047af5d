"""Small tables for the operators' tests, with the odd rows that each must bear."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, texts: list[str | None], first_id: int = 0) -> DataFrame:
    rows = [(first_id + i, text, "en", "src") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)


def table(folder: str, spark: SparkSession, name: str) -> list:
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def clashing(df: DataFrame, *names: str) -> DataFrame:
    """The rows with more columns, named as an operator names its own."""
    return df.withColumns({n: F.lit("own") for n in names})
