"""Request bodies from folders of raw text files, numbered by file and line.

Each line holds one request as a JSON object: ``content_type``, and ``payload``, the raw
body as a string or null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowkeep.sources.bodies import strict_json
from rowkeep.sources.outputs import materialize


def read_request_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line: seq, file, line (from 1), content_type, payload and is_readable.

    ``seq`` counts the lines of all files from 1, in the order of file name and line.
    ``is_readable`` is false for a line that isn't such an object; it has no payload.

    Large files are read in many pieces at once. A task numbers the lines of its pieces,
    and each piece's first number follows from the line counts of those before it: one
    row per piece, so the only ordered step over everything stays small.
    """
    lines = spark.read.option("lineSep", "\n").text(folder)
    lines = lines.select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("at"),
        strict_json(F.col("value")).alias("body"),
    )

    def text(name: str) -> tuple[F.Column, F.Column]:
        """A field's string, and whether the field is there as a string or null."""
        kind = F.schema_of_variant(F.try_variant_get("body", f"$.{name}", "variant"))
        return F.when(kind == "STRING", F.try_variant_get("body", f"$.{name}", "string")), F.coalesce(kind.isin("STRING", "VOID"), F.lit(False))

    (content_type, typed), (payload, told) = text("content_type"), text("payload")
    readable = typed & told
    lines = lines.select("file", "path", "piece", "at", F.when(readable, content_type).alias("content_type"), F.when(readable, payload).alias("payload"), readable.alias("is_readable"))
    # Written once, since numbers given while reading must not change between two reads.
    lines = materialize(spark, lines, "request_lines")

    pieces = lines.groupBy("file", "path", "piece").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.orderBy("file", "path", "piece").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("file", "path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select(
        "path", "piece", "first",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("n").over(in_file), F.lit(0)).alias("n_in_file"),
    )
    place = F.col("at") - F.col("first") + 1
    return lines.join(starts, ["path", "piece"]).select(
        (F.col("n_before") + place).alias("seq"), "file", (F.col("n_in_file") + place).alias("line"), "content_type", "payload", "is_readable"
    )
