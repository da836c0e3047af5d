import base64
import gzip
import hashlib
from pathlib import Path

from rowkeep.llm import warc

SCHEMA = "page_id long, url string, html string"


def check(rows, got, least=0):
    first = {}
    for page, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", page)
    assert len(got) == len(rows)
    told = {r["page_id"]: r for r in got}
    for page, _, html in rows:
        data = (html or "").encode()
        refers = first[html or ""] if first[html or ""] != page and len(data) >= least else None
        r = told[page]
        assert r["intact"]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == ("response" if refers is None else "revisit", refers)


def test_pages(spark, tables, tmp_path):
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    warc.write_archives(pages, str(tmp_path / "a"))
    check([(r["page_id"], r["url"], r["html"]) for r in pages.collect()], warc.archived_pages(spark, str(tmp_path / "a")).collect())


def test_odd_payloads_in_small_chunks(spark, tmp_path):
    # Made up: payloads that look like the borders of archive records.
    border = "\r\n\r\nWARC/1.0\r\n"
    texts = [None, "", border, border * 5, "WARC/1.0\r\nx", "a\r\n\r\n", "\r\n" * 9, "WARC", "é😀" * 50, "x" * 1000, "x" * 1000, "\nWARC/1.0", "12345678\nWARC/1.0\r\n"]
    rows = [(i, None if i % 3 else "http://a/b c\r\nd", t) for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, SCHEMA)
    for size in (10, 1 << 20):
        path = str(tmp_path / str(size))
        warc.write_archives(pages, path, least_bytes=1, chunk_chars=size)
        check(rows, warc.archived_pages(spark, path).collect(), least=1)
        chunks = [r for r in warc.read_archives(spark, path).collect() if r["page_id"] == 9]
        assert "".join(r["chunk"] for r in sorted(chunks, key=lambda r: r["chunk_no"])) == "x" * 1000
        for file in Path(path).glob("*.gz"):
            data = gzip.decompress(file.read_bytes())
            assert not data or data.startswith(b"WARC/1.0\r\n") and data.endswith(b"\r\n\r\n")


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert warc.archived_pages(spark, str(tmp_path / "none")).count() == 0
