"""Change logs of any declared table, and key changes anywhere in a log, against a model that takes one request at a time."""

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import service_model as M
from rowkeep import BOOKS, STUDENTS, FieldSpec, TableSpec
from rowkeep.operators import changes, copies
from rowkeep.operators.carry import carry_last, chunk_of, order_cuts
from rowkeep.plans import students as S
from test_students import _inputs, _table

JSON = "application/json"
SCHEMA = "seq long, received_at timestamp, ts timestamp, actor long, op string, target_id long, content_type string, payload string"
ROSTER = {k: (f"n{k}", "x" if k % 2 else None, None) for k in range(6)}


def _log(spark, requests):
    """requests: (op, target_id, body) in order."""
    rows = [(i, None, None, None, op, target, JSON, None if body is None else json.dumps(body)) for i, (op, target, body) in enumerate(requests)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def _families(roster, requests):
    """{id: (origin id, origin seq, generation, copied seq)} after a log with key changes."""
    table, outcomes, _, _ = M.apply_students(roster, requests, allow_rekey=True)
    born = {k: (k, None, 0, None) for k in roster}
    for r in sorted(requests, key=lambda r: r["seq"]):
        status = outcomes.get(r["seq"], (None, None, None))[2]
        if status == "created":
            born[outcomes[r["seq"]][1]] = (outcomes[r["seq"]][1], r["seq"], 0, None)
        elif status == "copied":
            origin, seq, generation, _ = born[r["target_id"]]
            born[M.validate_student(r["op"], r["content_type"], r["payload"])["id"]] = (origin, seq, generation + 1, r["seq"])
    return {k: born[k] for k in table}


def _compare(spark, requests):
    df = _log(spark, requests)
    model = [r.asDict() for r in df.collect()]
    table, outcomes, _, _ = M.apply_students(ROSTER, model, allow_rekey=True)
    stored = spark.createDataFrame([(k, *v) for k, v in ROSTER.items()], STUDENTS.schema())
    validated = changes.validated_requests(df, ("create", "update", "patch", "delete"), STUDENTS)
    log = changes.classify(stored, validated, STUDENTS, key_changes=True)
    assert {r["seq"]: (r["op"], r["id"], r["status"]) for r in log.outcomes().collect()} == outcomes
    rows = copies.lineage(log).collect()
    assert {r["id"]: (r["first_name"], r["last_name"], r["dob"]) for r in rows} == table
    assert {r["id"]: (r["origin"]["key"], r["origin"]["seq"], r["generation"], r["copied_seq"]) for r in rows} == _families(ROSTER, model)
    return outcomes


def test_chains_of_copies(spark):
    chain = [("patch", k, {"id": k + 1, **({"last_name": f"l{k}"} if k % 3 == 0 else {})}) for k in range(5, 16)]
    again = [("delete", 9, None), ("patch", 9, {"id": 30}), ("patch", 16, {"id": 9}), ("patch", 9, {"id": 30}), ("update", 30, {"id": 31, "first_name": "new"})]
    late = [("create", None, {"id": 40, "first_name": "own"}), ("patch", 40, {"id": 41}), ("delete", 40, None), ("patch", 41, {"id": 40, "first_name": " "}), ("patch", 41, {"id": 40})]
    outcomes = _compare(spark, chain + again + late)
    assert [o[2] for o in outcomes.values()].count("copied") == 16


@pytest.mark.parametrize("seed", [1, 2])
def test_random_key_changes(spark, seed):
    # Made-up requests over few keys, so that copies of copies and freed keys are common.
    random.seed(seed)
    requests = []
    for _ in range(400):
        op, key, other = random.choice(["create", "update", "patch", "patch", "patch", "delete"]), random.randrange(14), random.randrange(14)
        body = {"id": other if random.random() < 0.8 else key}
        if op != "patch" or random.random() < 0.3:
            body["first_name"] = random.choice(["a", "b", "c", " "])
        if random.random() < 0.3:
            body["last_name"] = random.choice([None, "", "z"])
        requests.append((op, None if op == "create" else key, None if op == "delete" else body))
    _compare(spark, requests)


def test_the_whole_log_with_key_changes(spark, tables):
    roster, reqs = _inputs(tables)
    table, _, _, _ = M.apply_students(roster, reqs, allow_rekey=True)
    assert _table(S.student_change_batch_with_rekeys(spark, tables)) == table
    rows = {r["id"]: tuple(r)[1:] for r in S.student_copy_families(spark, tables).collect()}
    born = _families(roster, reqs)
    sizes = Counter(b[:2] for b in born.values())
    assert rows == {k: (*b, sizes[b[:2]]) for k, b in born.items() if sizes[b[:2]] > 1}


def test_tables_of_one_s_own(spark, tmp_path):
    """Books get updates and deletes too, and a table may name its key and fields as it likes."""
    requests = [
        ("create", None, {"code": 3, "on": "2020-1-2"}), ("create", None, {"code": 4}), ("create", None, {"code": 4, "on": None}), ("patch", 1, {"note": "x" * 6}),
        ("patch", 1, {"note": " "}), ("update", 1, {"code": 1, "on": "2021-05-06", "unknown": 1}), ("delete", 2, None), ("patch", 2, {"note": "a"}), ("patch", 1, {"code": 9}),
    ]
    days = TableSpec("days", "code", (FieldSpec("note", "text", required=False, nullable=True, allow_blank=True, max_length=5), FieldSpec("code", "int"), FieldSpec("on", "date")))
    first = dt.date(2000, 1, 1)
    table = changes.apply_changes(spark.createDataFrame([("n", 1, first), (None, 2, first)], days.schema()), _log(spark, requests), days, str(tmp_path / "days"))
    assert {tuple(r) for r in table.collect()} == {("", 1, dt.date(2021, 5, 6)), (None, 3, dt.date(2020, 1, 2))}
    outcomes = {r["seq"]: r["status"] for r in spark.read.parquet(str(tmp_path / "days/outcomes")).collect()}
    assert [outcomes[i] for i in range(9)] == ["created", "invalid", "invalid", "invalid", "updated", "updated", "deleted", "not_found", "rekey_unsupported"]
    errors = {(r["seq"], r["field"], r["code"]) for r in spark.read.parquet(str(tmp_path / "days/errors")).collect()}
    assert errors == {(1, "on", "required"), (2, "on", "null"), (3, "note", "max_length")}

    books = spark.createDataFrame([(1, "Dune", "Herbert")], BOOKS.schema())
    table = changes.apply_changes(books, _log(spark, [("patch", 1, {"title": "Emma"}), ("create", None, {"id": 2, "title": "A"})]), BOOKS, str(tmp_path / "books"))
    assert [tuple(r) for r in table.collect()] == [(1, "Emma", "Herbert")]
    for fields in ((FieldSpec("id", "int"), FieldSpec("op", "text")), (FieldSpec("id", "text"),)):
        with pytest.raises(ValueError):
            changes.validated_requests(_log(spark, requests), ("create",), TableSpec("bad", "id", fields))


def test_chunks_stay_even_and_change_no_result(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") == 7, 2**62).otherwise(F.col("id")).alias("seq"), (F.col("id") % 3).alias("key"), F.when(F.col("id") % 10 == 0, F.col("id")).alias("v"))
    cuts = order_cuts(rows, "seq", rows_per_chunk=1000)
    sizes = [r["count"] for r in rows.groupBy(chunk_of("seq", cuts)).count().collect()]
    assert len(sizes) == 20 and max(sizes) < 2000
    assert order_cuts(rows, "seq") == [] and order_cuts(rows.where("false"), "seq") == []
    for how in ("last", "max", "sum"):
        one, many = (carry_last(rows, "key", "seq", c, ["v"], how) for c in ([], cuts))
        assert one.exceptAll(many.select(one.columns)).isEmpty() and many.count() == 20_000


def test_a_row_searches_the_cuts_once(spark):
    cuts = [-5, 0, 3, 4, 90, 91, 1000]
    where = chunk_of("seq", cuts)
    assert str(where).count("seq") == 1
    rows = spark.range(-10, 1100).withColumnRenamed("id", "seq").select("seq", where.alias("chunk")).collect()
    assert all(r["chunk"] == sum(c <= r["seq"] for c in cuts) for r in rows)
