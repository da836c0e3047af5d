"""Write web pages as WARC archives and read the archives back, chunk by chunk.

A page travels as rows of (record, chunk number, chunk), so no task ever holds a whole
oversized payload beside the page's own row. Each chunk becomes a WARC record: the first
a ``response``, those after it ``continuation`` records, numbered as the format's
segments are. SHA-1 digests are carried along from chunk to chunk. A page whose payload
an earlier page has too is a ``revisit`` record that refers to it.

Archives are gzip-compressed text files written and read by Spark alone, so they can lie
in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowkeep.llm.words import small_batches
from rowkeep.sources.outputs import materialize

CHUNK_CHARS = 1 << 20
# What lies between two records of an archive. Chunks are cut so that none holds it.
BORDER = "\r\n\r\nWARC/1.0\r\n"
_VERSION = BORDER[4:]


def chunks(pages: DataFrame, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Replace ``html`` by rows of chunk_no, chunk and last; null is one empty chunk.

    Payloads are cut every ``chunk_chars`` characters, and within each text that could
    be taken for the border of two records.
    """
    piece_of = lambda i: F.substr("_body", i * chunk_chars + 1, F.lit(chunk_chars))
    apart = lambda piece: F.split(piece, r"(?<=^WARC|\nWARC)(?=/1\.0)")
    marked = lambda text: F.contains(text, F.lit("WARC/1.0"))

    # Only the places of the chunks are listed for a page; each row then cuts its own chunk.
    pieces = F.sequence(F.lit(0), F.greatest(F.floor((F.length("_body") - 1) / chunk_chars), F.lit(0)).cast("int"))
    place = lambda i, j: F.struct(i.alias("piece"), j.alias("part"))
    parts = F.flatten(F.transform(pieces, lambda i: F.transform(F.sequence(F.lit(0), F.size(apart(piece_of(i))) - 1), lambda j: place(i, j))))
    places = F.when(marked("_body"), parts).otherwise(F.transform(pieces, lambda i: place(i, F.lit(0))))
    listed = pages.withColumn("_body", F.coalesce("html", F.lit(""))).drop("html").withColumn("_places", places)
    placed = listed.select("*", F.posexplode("_places").alias("chunk_no", "_at")).withColumn("last", F.col("chunk_no") == F.size("_places") - 1)
    cut = placed.withColumn("_piece", piece_of(F.col("_at.piece")))
    chunk = F.when(marked("_piece"), F.get(apart(F.col("_piece")), F.col("_at.part"))).otherwise(F.col("_piece"))
    return cut.withColumn("chunk", chunk).drop("_body", "_places", "_at", "_piece")


def payload_digests(chunked: DataFrame) -> DataFrame:
    """Join chunk rows to one row per record, with payload_digest and payload_bytes.

    The digest is the base32 SHA-1 of all chunks. The chunks of a record must follow one
    another within a partition; other columns are those of the last chunk.
    """
    kept = chunked.drop("chunk", "chunk_no", "last", "payload_digest", "payload_bytes").schema
    names = kept.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, size = hashlib.sha1(), 0
        for batch in batches:
            ends, digests, sizes = [], [], []
            chunk = batch.column(len(names)).cast(pa.binary())
            for i, last in enumerate(batch.column(len(names) + 1).to_pylist()):
                data = chunk[i].as_buffer()
                digest.update(data)
                size += data.size
                if last:
                    ends.append(i)
                    digests.append(base64.b32encode(digest.digest()).decode())
                    sizes.append(size)
                    digest, size = hashlib.sha1(), 0
            own = batch.take(pa.array(ends, pa.int32())).columns[: len(names)]
            yield pa.RecordBatch.from_arrays([*own, pa.array(digests, pa.string()), pa.array(sizes, pa.int64())], names=[*names, "payload_digest", "payload_bytes"])

    schema = T.StructType([*kept.fields, T.StructField("payload_digest", T.StringType()), T.StructField("payload_bytes", T.LongType())])
    return chunked.select(*names, "chunk", "last").mapInArrow(run, schema)


def _header(name: str, value: Column) -> Column:
    """A header line; none where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def _record_id(page_id: Column, chunk_no: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(":"), chunk_no.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, chunk_chars: int = CHUNK_CHARS) -> None:
    """Write a record for every page (page_id, url, html) to archives under ``path``.

    Of the pages with equal payloads of at least ``least_bytes``, the one with the
    smallest page_id is a response and the others revisit it. Needs unique, non-null
    page_ids. A null payload counts as empty; a null url is left out of the record.
    """
    spark = pages.sparkSession
    small_batches(spark, 64)
    pages = pages.select("page_id", "url", "html").where(F.col("page_id").isNotNull())
    own = materialize(spark, payload_digests(chunks(pages.drop("url"), chunk_chars)), "warc-digests")
    first = own.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "payload_bytes").agg(F.min("page_id").alias("first"))
    told = own.join(first, ["payload_digest", "payload_bytes"], "left").withColumn("refers_to", F.when(F.col("first") < F.col("page_id"), F.col("first"))).drop("first")
    revisit = F.col("refers_to").isNotNull()
    records = chunks(pages.join(told, "page_id").withColumn("html", F.when(~revisit, F.col("html"))), chunk_chars)
    cut = ~F.col("last") | (F.col("chunk_no") > 0)
    later = F.col("chunk_no") > 0
    head = [
        _header("WARC-Type", F.when(revisit, F.lit("revisit")).when(later, F.lit("continuation")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", _record_id(F.col("page_id"), F.col("chunk_no"))),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _header("WARC-Refers-To", _record_id(F.col("refers_to"), F.lit(0))),
        _header("WARC-Segment-Number", F.when(cut, F.col("chunk_no") + 1)),
        _header("WARC-Segment-Origin-ID", F.when(later, _record_id(F.col("page_id"), F.lit(0)))),
        _header("WARC-Segment-Total-Length", F.when(later & F.col("last"), F.col("payload_bytes"))),
        _header("Payload-Length", F.col("payload_bytes")),
        _header("Content-Type", F.lit("text/html; charset=utf-8")),
        _header("Content-Length", F.octet_length("chunk")),
    ]
    records.select(F.concat(F.lit(_VERSION), *head, F.lit("\r\n"), F.col("chunk")).alias("value")).write.text(path, compression="gzip", lineSep="\r\n\r\n")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Chunk rows of archives that ``write_archives`` wrote, in their order within each file.

    Columns: page_id, record_type (response or revisit), refers_to, told_digest and
    told_bytes (from the headers), chunk_no, last and chunk.
    """
    small_batches(spark, 64)
    head = F.substring_index("record", "\r\n\r\n", 1)
    body = F.substr("record", F.length("head") + 5)
    # Only the first record of a file still has the version line.
    rows = spark.read.option("lineSep", BORDER).text(path).select(F.when(F.startswith("value", F.lit(_VERSION)), F.substr("value", F.lit(len(_VERSION) + 1))).otherwise(F.col("value")).alias("record"))

    def told(name: str, value: str = r"([^\r]*)") -> Column:
        return F.nullif(F.regexp_extract("head", rf"(?:\A|\n){name}: {value}", 1), F.lit(""))

    found = rows.withColumn("head", head).select(
        told("WARC-Record-ID", r"<urn:page:(-?\d+)").cast("long").alias("page_id"),
        F.when(told("WARC-Type") == "revisit", F.lit("revisit")).otherwise(F.lit("response")).alias("record_type"),
        told("WARC-Refers-To", r"<urn:page:(-?\d+)").cast("long").alias("refers_to"),
        told("WARC-Payload-Digest", r"sha1:(\w+)").alias("told_digest"),
        told("Payload-Length").cast("long").alias("told_bytes"),
        (F.coalesce(told("WARC-Segment-Number").cast("int"), F.lit(1)) - 1).alias("chunk_no"),
        (told("WARC-Segment-Number").isNull() | told("WARC-Segment-Total-Length").isNotNull()).alias("last"),
        told("Content-Length").cast("long").alias("length"),
        body.alias("body"),
    )
    # Behind the last record of a file stands its line end.
    chunk = F.when(F.octet_length("body") > F.col("length"), F.substr("body", F.lit(1), F.length("body") - 4)).otherwise(F.col("body"))
    return found.withColumn("chunk", chunk).drop("body", "length")


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page, from the archives alone.

    page_id, record_type, refers_to, payload_digest, payload_bytes, and ``intact``:
    whether a response's payload has the digest and length that its headers tell. A
    revisit has those of the page it refers to.
    """
    found = payload_digests(read_archives(spark, path))
    revisit = F.col("record_type") == "revisit"
    return found.select(
        "page_id",
        "record_type",
        "refers_to",
        F.when(revisit, F.col("told_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        F.when(revisit, F.col("told_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        (revisit | ((F.col("told_digest") == F.col("payload_digest")) & (F.col("told_bytes") == F.col("payload_bytes")))).alias("intact"),
    )
