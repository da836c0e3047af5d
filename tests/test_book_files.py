"""Book imports from raw text files, and rescued submissions, against the sequential model."""

import json
import re

from duck import rows

import service_model as M
from rowkeep.plans import books as B
from rowkeep.sources.files import read_request_lines

CATALOG = "id long, title string, authour string"


def _plain(title, authour):
    return tuple(re.sub(r"\s+", " ", M.strip(x.lower())) for x in (title, authour))


def test_lines_keep_their_numbers_however_files_are_split(spark, tmp_path):
    want = []
    for name in ("b.jsonl", "a.jsonl", "c.jsonl"):
        bodies = [f"{name} {i} " + "é" * (i % 90) for i in range(700)]
        (tmp_path / name).write_text("".join(json.dumps({"payload": b, "content_type": "application/json"}) + "\n" for b in bodies))
        want += [(name, i + 1, b) for i, b in enumerate(bodies)]
    (tmp_path / "d.jsonl").write_text("")
    want = [(n + 1, *line) for n, line in enumerate(sorted(want))]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128MB", "5000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = read_request_lines(spark, str(tmp_path)).select("seq", "file", "line", "payload").collect()
            assert sorted(map(tuple, got)) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_import_reports_every_line(spark, tmp_path):
    # Made up for the test.
    book = lambda key, title: json.dumps({"id": key, "title": title, "authour": "x"})
    line = lambda payload, kind="application/json": json.dumps({"content_type": kind, "payload": payload})
    folder, out = tmp_path / "in", str(tmp_path / "out")
    folder.mkdir()
    (folder / "2.jsonl").write_text("\n".join([line(book(1, "later")), line("id=2&title=t&authour=a", "application/x-www-form-urlencoded"), line(None)]))
    (folder / "1.jsonl").write_text("\n".join([line(book(1, "first")), "", "{bad", "[1]", '{"payload": "{}"}', line(7), line(book(9, "taken")), line(book(3, " ")), line(book(1, "first"))]) + "\n")
    catalog = spark.createDataFrame([(9, "stored", "y")], CATALOG)
    got = sorted(map(tuple, B.import_book_files(spark, catalog, str(folder), out).collect()))
    unreadable = [("1.jsonl", n, None, "unreadable") for n in range(2, 7)]
    assert got == [
        ("1.jsonl", 1, 1, "created"), *unreadable, ("1.jsonl", 7, 9, "duplicate"), ("1.jsonl", 8, 3, "invalid"), ("1.jsonl", 9, 1, "duplicate"),
        ("2.jsonl", 1, 1, "duplicate"), ("2.jsonl", 2, 2, "created"), ("2.jsonl", 3, None, "invalid"),
    ]
    assert sorted(map(tuple, spark.read.parquet(f"{out}/catalog").collect())) == [(1, "first", "x"), (2, "t", "a"), (9, "stored", "y")]
    errors = {tuple(r) for r in spark.read.parquet(f"{out}/errors").select("file", "line", "field", "code").collect()}
    assert ("1.jsonl", 3, "non_field_errors", "unreadable") in errors and ("1.jsonl", 8, "title", "blank") in errors


def test_rescued_books(spark, tables):
    posts = rows(tables, "SELECT DISTINCT seq, content_type, payload FROM book_posts")
    catalog = {r[0]: (r[1], r[2]) for r in rows(tables, "SELECT id, title, authour FROM book_catalog")}
    table, outcomes = M.apply_books(catalog, posts)
    known, want = {_plain(*book) for book in table.values()}, []
    for seq, kind, payload in sorted(posts, key=lambda p: p[0]):
        if outcomes[seq][1] == "duplicate":
            sent = M.validate_book(kind, payload)
            if _plain(sent["title"], sent["authour"]) not in known:
                known.add(_plain(sent["title"], sent["authour"]))
                want.append((seq, sent["id"], sent["title"], sent["authour"]))
    got = B.book_lost_post_rescue(spark, tables).collect()
    assert sorted((r["seq"], r["taken_id"], r["title"], r["authour"]) for r in got) == want
    new = {r["new_id"] for r in got}
    assert len(new) == len(got) and None not in new and not new & set(table)


def test_free_keys_lie_between_taken_ones(spark):
    taken = lambda *keys: spark.createDataFrame([(k, "t", "a") for k in keys], CATALOG)
    assert B.ops.first_free_key(taken(), 1) == 1
    assert B.ops.first_free_key(taken(1, 2, 3, 5), 2) == 6
    assert B.ops.first_free_key(taken(-4, 1, 2, 3, 5, 2**63 - 1), 3) == 8
