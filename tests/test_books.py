"""Book jobs against the sequential model, on the smallest tables and the odd-rows copy."""

import json

from duck import rows

import service_model as M
from rowkeep.plans import books as B
from rowkeep.sources.tables import SCHEMAS


def _model(folder):
    posts = rows(folder, "SELECT DISTINCT seq, content_type, payload FROM book_posts")
    catalog = {r[0]: (r[1], r[2]) for r in rows(folder, "SELECT id, title, authour FROM book_catalog")}
    table, outcomes = M.apply_books(catalog, posts)
    return catalog, posts, table, outcomes


def test_book_batch_outcomes_and_replies(spark, tables):
    catalog, posts, table, outcomes = _model(tables)
    got = {r["seq"]: (r["id"], r["status"], r["n_errors"]) for r in B.book_post_outcomes(spark, tables).collect()}
    assert got == {s: o[:3] for s, o in outcomes.items()}
    replies = {r["seq"]: r for r in B.book_post_replies(spark, tables).collect()}
    for seq, o in outcomes.items():
        reply = replies[seq]
        assert reply["message"] == "New Book"
        assert (reply["book_title"], reply["book_authour"]) == (o[3] or (None, None))
    new = {r["id"]: (r["title"], r["authour"]) for r in B.book_post_batch(spark, tables).collect()}
    assert new == table
    # Laws: stored rows pass unchanged, and growth equals the number of creates.
    assert all(new[k] == v for k, v in catalog.items())
    assert len(new) - len(catalog) == sum(1 for o in outcomes.values() if o[1] == "created")


def test_book_validation_matches_model(spark, tables):
    _, posts, _, _ = _model(tables)
    by_seq = {p[0]: p for p in posts}
    for r in B.book_request_validation(spark, tables).collect():
        want = M.validate_book(by_seq[r["seq"]][1], by_seq[r["seq"]][2])
        assert [tuple(e) for e in r["errors"]] == want["errors"]
        assert (r["id"], r["title"], r["authour"]) == (want["id"], want["title"], want["authour"])
        assert r["is_valid"] == (not want["errors"])


def test_contested_keys(spark, tables):
    catalog, posts, _, _ = _model(tables)
    valid = {}
    for seq, ct, payload in sorted(posts):
        v = M.validate_book(ct, payload)
        if not v["errors"]:
            valid.setdefault(v["id"], []).append((seq, v["title"]))
    want = {}
    for key, subs in valid.items():
        stored = key in catalog
        if len(subs) >= 2 or stored:
            want[key] = (len(subs), stored, None if stored else subs[0][0], len({t for _, t in subs}))
    got = {r["id"]: (r["n_valid"], r["was_stored"], r["winner_seq"], r["n_titles"]) for r in B.book_contested_keys(spark, tables).collect()}
    assert got == want


def test_catalog_exports_round_trip(spark, tables):
    catalog = {r[0]: (r[1], r[2]) for r in rows(tables, "SELECT id, title, authour FROM book_catalog")}
    exported = B.book_catalog_json_export(spark, tables).collect()
    assert len(exported) == len(catalog)
    for r in exported:
        obj = json.loads(r["json"], object_pairs_hook=list)
        assert [k for k, _ in obj] == ["id", "title", "authour"]
        assert r["id"] == obj[0][1] and (obj[1][1], obj[2][1]) == catalog[r["id"]]
    written = B.book_catalog_parquet_write(spark, tables)
    assert [(f.name, f.dataType.simpleString()) for f in written.schema] == [("id", "bigint"), ("title", "string"), ("authour", "string")]
    assert {r["id"]: (r["title"], r["authour"]) for r in written.collect()} == catalog


def test_key_lookup_pushes_filter(spark, tables):
    df = B.book_key_lookup(spark, tables, 7)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,7)]" in plan
    assert [r["id"] for r in df.collect()] == [r[0] for r in rows(tables, "SELECT id FROM book_catalog WHERE id = 7")]


def test_the_error_report_parses_each_body_once(spark, tmp_path):
    # Made-up bodies.
    rows = [(1, None, None, "application/json", '{"id": 5, "title": " "}'), (2, None, None, "application/json", '{"id": 6, "title": "a", "authour": "b"}')]
    spark.createDataFrame(rows, SCHEMAS["book_posts"]).write.parquet(str(tmp_path / "book_posts.parquet"))
    report = B.book_post_validation_errors(spark, str(tmp_path))
    assert report._jdf.queryExecution().optimizedPlan().toString().count("parseJson(") == 1
    assert {tuple(r) for r in report.collect()} == {(1, 5, "authour", "required"), (1, 5, "title", "blank")}
