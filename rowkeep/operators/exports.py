"""Table sinks: Parquet under the declared schema, and JSON lines with explicit nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeep.sources import outputs
from rowkeep.specs import TableSpec


def save_table(spark: SparkSession, table: DataFrame, spec: TableSpec, out_dir: str) -> DataFrame:
    """Write a table under its declared schema, rows ordered by key in each file, and read it back.

    The read-back is checked against the declared schema and the source's row count.
    """
    schema = spec.schema()
    written = outputs.write_and_read_back(spark, table, out_dir, schema, sort_by=spec.key)
    outputs.check_read_back(spark, out_dir, schema, table.count())
    return written


def export_json(spark: SparkSession, table: DataFrame, spec: TableSpec, out_dir: str) -> DataFrame:
    """Write every row as one JSON object per line and return (key, json) read back from the files.

    Keys follow the declared field order; nulls are written as explicit JSON nulls
    and dates as YYYY-MM-DD text.
    """
    (
        table.select(*[F.col(f.name).cast(f.spark_type) for f in spec.fields])
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .json(out_dir)
    )
    lines = spark.read.text(out_dir)
    return lines.select(
        F.get_json_object("value", f"$.{spec.key}").cast("long").alias(spec.key),
        F.col("value").alias("json"),
    )
