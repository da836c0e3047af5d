"""Drop lines that many documents repeat, with a levelled store of line hashes.

The store is a series of sorted runs, each a bucketed set of line keys with the number of
documents that hold the key and the document that keeps it. A new batch of lines is
merged with the runs by an anti-join: keys that the runs have settled add nothing, the
others form a new run. When a level is full, its runs are compacted into one run of the
next level, so the number of runs grows with the logarithm of the number of batches.

Everything is built from DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeep.sources.outputs import run_dir

LEAST_CHARS = 20
LEAST_DOCUMENTS = 3
BATCHES = 4
RUNS_PER_LEVEL = 2

_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class LineRuns:
    """Sorted runs of line keys in a folder that the cluster shares.

    Batches must come in the order in which documents keep lines: the first document
    that holds a key keeps it.
    """

    def __init__(self, folder: str, least_documents: int = LEAST_DOCUMENTS, runs_per_level: int = RUNS_PER_LEVEL):
        self.folder, self.least, self.width = folder, least_documents, runs_per_level
        self.levels: list[list[DataFrame]] = []
        self.written = 0

    def _write(self, run: DataFrame) -> DataFrame:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        run.repartition("k1", "k2").sortWithinPartitions("k1", "k2").write.parquet(path)
        return run.sparkSession.read.parquet(path)

    def merged(self) -> DataFrame | None:
        """All runs as one: the documents of each key, and the document that keeps it."""
        runs = [run for level in self.levels for run in level]
        return self._merge(runs) if runs else None

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        if len(runs) == 1:
            return runs[0]
        return reduce(DataFrame.unionByName, runs).groupBy("k1", "k2").agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch: one row (k1, k2, doc_id) for each document and key."""
        keys = lines.groupBy("k1", "k2").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        known = self.merged()
        if known is not None:
            keys = keys.join(known.where(F.col("documents") >= self.least), ["k1", "k2"], "left_anti")
        level, run = 0, self._write(keys)
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.width:
                return
            run, self.levels[level] = self._write(self._merge(self.levels[level])), []
            level += 1

    def repeated(self) -> DataFrame | None:
        """The keys found in enough documents, with the document that keeps each."""
        known = self.merged()
        return None if known is None else known.where(F.col("documents") >= self.least).select("k1", "k2", "keeper")


def drop_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Remove lines that at least ``least_documents`` documents share, but from one of them.

    A line counts by its key (see ``line_key``) if that has ``least_chars`` characters.
    The document with the largest doc_id keeps its lines. Replaces ``text`` by what is
    left and adds ``n_lines`` (before) and ``n_dropped``. A null or empty text is one
    empty line; a null text stays null. ``docs`` needs a unique, non-null integer doc_id.

    A row with a null doc_id is left as it is.

    Documents are taken in ``batches`` ranges of doc_id, the largest first.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "line-dedup")
    split = F.split(F.coalesce("text", F.lit("")), "\n")
    bounds = docs.stat.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    batch = reduce(lambda a, b: a + b, [(F.col("doc_id") <= int(x)).cast("int") for x in sorted(set(bounds))], F.lit(0))
    key = line_key(F.col("line"))
    lines = docs.select("doc_id", F.posexplode(split).alias("at", "line")).select("doc_id", "at", key.alias("key")).where(F.length("key") >= least_chars)
    hashed = lines.select("doc_id", "at", F.xxhash64("key").alias("k1"), F.xxhash64(F.lit("second"), "key").alias("k2"), batch.alias("batch"))
    hashed.write.partitionBy("batch").parquet(f"{folder}/lines")
    stored = spark.read.schema("doc_id long, at int, k1 long, k2 long, batch int").parquet(f"{folder}/lines")

    runs = LineRuns(folder, least_documents)
    for i in range(len(set(bounds)) + 1):
        runs.add(stored.where(F.col("batch") == i).select("doc_id", "k1", "k2").distinct())
    dropped = (
        stored.join(runs.repeated(), ["k1", "k2"])
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id")
        .agg(F.collect_set("at").alias("_dropped"))
    )
    found = docs.drop("n_lines", "n_dropped").join(dropped, "doc_id", "left").withColumn("_lines", split)
    found = found.withColumns({"n_lines": F.size("_lines").cast("long"), "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long")})
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_dropped"))
    kept = F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n")
    return found.withColumn("text", F.when(F.col("n_dropped") > 0, kept).otherwise(F.col("text"))).select(*docs.drop("n_lines", "n_dropped").columns, "n_lines", "n_dropped")
