"""Where jobs write, and how: run folders under the shared checkpoint folder.

Outputs go to a fresh folder per run under the folder the cluster names in
``spark.checkpoint.dir``, so a retried or concurrent run never overwrites another
run's table. Writes also cut lineage: later stages read the written table instead
of recomputing the plan that produced it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Only a local-mode session without one gets a fresh local folder; on a cluster a
    missing setting is an error, since a machine-local folder is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="rowkeep-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job."""
    return f"{checkpoint_root(spark)}/rowkeep/{job}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, sort_by: str | None = None) -> None:
    """Write a table; with sort_by, rows inside each file are ordered by that column."""
    if sort_by is not None:
        df = df.sortWithinPartitions(sort_by)
    df.write.mode("overwrite").parquet(path)


def write_and_read_back(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType, sort_by: str | None = None) -> DataFrame:
    """Write ``df`` under the declared schema and return the table read back with that schema."""
    write_parquet(df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]), path, sort_by)
    return spark.read.schema(schema).parquet(path)


def check_read_back(spark: SparkSession, path: str, schema: T.StructType, expected_rows: int) -> None:
    """Fail when the files of a written table differ from its schema or from what was written.

    The columns and types are those that the files themselves tell. Columns that the
    schema declares as never null must hold no null.
    """
    files = spark.read.parquet(path)
    got = [(f.name, f.dataType) for f in files.schema.fields]
    want = [(f.name, f.dataType) for f in schema.fields]
    if got != want:
        raise ValueError(f"read-back schema {got} differs from declared {want}")
    never_null = [f.name for f in schema.fields if not f.nullable]
    found = files.agg(F.count("*"), *[F.count_if(F.col(n).isNull()) for n in never_null]).first()
    if found[0] != expected_rows:
        raise ValueError(f"read back {found[0]} rows, wrote {expected_rows}")
    if any(found[1:]):
        raise ValueError(f"nulls in columns that never hold them: {[n for n, k in zip(never_null, found[1:]) if k]}")


def materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result to a new run folder and return it read back.

    Used for the validated request log: the parse and checks run once, later
    filters and joins read plain columns, and a lost executor re-reads the files
    instead of re-running the parse.
    """
    path = run_dir(spark, job)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
