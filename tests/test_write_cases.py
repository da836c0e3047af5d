"""Write semantics on tiny hand-made tables: each case's statuses and resulting rows."""

import datetime as dt

import service_model as M
from rowkeep.operators import books as book_ops
from rowkeep.operators import changes as change_ops
from rowkeep.plans.students import rekey_outcomes
from rowkeep.specs import BOOKS, STUDENTS

JSON = "application/json"
REQ_SCHEMA = "seq long, received_at timestamp, ts timestamp, actor long, op string, target_id long, content_type string, payload string"
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _roster(spark):
    rows = [(1, "Ann", "Lee", dt.date(2001, 2, 3)), (2, "Bo", None, None)]
    return spark.createDataFrame(rows, STUDENTS.schema())


def _apply(spark, requests):
    """requests: (op, target_id, payload) in order. Returns ({seq: status}, final table)."""
    rows = [(i + 1, T0 + dt.timedelta(seconds=i), None, None, op, target, JSON if payload is not None else None, payload) for i, (op, target, payload) in enumerate(requests)]
    df = spark.createDataFrame(rows, REQ_SCHEMA)
    validated = change_ops.validated_requests(df, ("create", "update", "patch", "delete"), STUDENTS)
    log = change_ops.classify(_roster(spark), validated, STUDENTS)
    statuses = {r["seq"]: r["status"] for r in log.outcomes().collect()}
    table = {r["id"]: (r["first_name"], r["last_name"], r["dob"]) for r in log.final_table().collect()}
    model_table, model_out, _, _ = M.apply_students(
        {1: ("Ann", "Lee", dt.date(2001, 2, 3)), 2: ("Bo", None, None)},
        [{"seq": r[0], "op": r[4], "target_id": r[5], "content_type": r[6], "payload": r[7]} for r in rows],
    )
    assert statuses == {s: o[2] for s, o in model_out.items()}
    assert table == model_table
    return statuses, table


def test_student_write_cases(spark):
    statuses, table = _apply(
        spark,
        [
            ("create", None, '{"id": 3, "first_name": "Cy"}'),
            ("create", None, '{"id": 3, "first_name": "Cy"}'),
            ("create", None, '{"id": 1, "first_name": ""}'),
            ("update", 1, '{"id": 1, "first_name": "Al"}'),
            ("update", 1, '{"first_name": "Al"}'),
            ("patch", 1, '{"dob": null}'),
            ("patch", 1, "{}"),
            ("patch", 9, '{"dob": "x"}'),
            ("patch", 1, '{"id": 5}'),
            ("patch", 1, '{"id": 2}'),
            ("delete", 2, None),
            ("delete", 2, None),
            ("delete", 3, None),
            ("create", None, '{"id": 3, "first_name": "Di"}'),
            ("patch", 2, '{"last_name": "x"}'),
            ("create", None, "{bad"),
            ("update", None, '{"id": 4, "first_name": "Ed"}'),
        ],
    )
    assert [statuses[i] for i in range(1, 18)] == [
        "created", "duplicate", "invalid", "updated", "invalid", "updated", "updated", "not_found",
        "rekey_unsupported", "invalid", "deleted", "not_found", "deleted", "created", "not_found", "invalid", "not_found",
    ]
    assert table == {1: ("Al", "Lee", None), 3: ("Di", None, None)}


def test_a_taken_key_is_reported_beside_other_errors(spark):
    bodies = [("update", 1, '{"id": 2}'), ("update", 1, '{"id": 5}'), ("patch", 9, '{"id": 2, "dob": "x"}')]
    df = spark.createDataFrame([(i, T0, None, None, op, target, JSON, body) for i, (op, target, body) in enumerate(bodies)], REQ_SCHEMA)
    log = change_ops.classify(_roster(spark), change_ops.validated_requests(df, ("update", "patch"), STUDENTS), STUDENTS)
    got = {r["seq"]: (r["status"], [tuple(e) for e in r["errors"]]) for r in log.outcomes().collect()}
    assert got[0] == ("invalid", [("first_name", "required"), ("id", "unique")])
    assert got[1] == ("invalid", [("first_name", "required")])
    assert got[2][0] == "not_found"


def test_rekey_statuses(spark):
    bodies = [(1, 5), (2, 5), (None, 6), (9, 7), (1, 2), (1, 1)]
    df = spark.createDataFrame([(i, T0, None, None, "patch", target, JSON, f'{{"id": {new}}}') for i, (target, new) in enumerate(bodies)], REQ_SCHEMA)
    found = rekey_outcomes(_roster(spark), change_ops.validated_requests(df, ("patch",), STUDENTS))
    assert {r["seq"]: r["status"] for r in found.collect()} == {0: "copied", 1: "duplicate", 2: "not_found", 3: "not_found", 4: "duplicate"}


def test_book_write_cases(spark):
    catalog = spark.createDataFrame([(1, "Dune", "Herbert")], BOOKS.schema())
    posts = [
        '{"id": 2, "title": "A", "authour": "B"}',
        '{"id": 1, "title": "C", "authour": "D"}',
        '{"id": 1, "title": "  ", "authour": "D"}',
        '{"id": 9, "title": "  ", "authour": "D"}',
        '{"id": 9, "title": "E", "authour": "F"}',
        '{"id": "9.0", "title": "G", "authour": "H"}',
    ]
    df = spark.createDataFrame([(i + 1, T0, None, JSON, p) for i, p in enumerate(posts)], "seq long, received_at timestamp, ts timestamp, content_type string, payload string")
    validated = book_ops.validated_submissions(df)
    state = book_ops.key_state(catalog, validated)
    out = {r["seq"]: (r["status"], r["book_title"]) for r in book_ops.outcomes(validated, state).collect()}
    assert out == {
        1: ("created", "A"), 2: ("duplicate", "Dune"), 3: ("invalid", "Dune"),
        4: ("invalid", None), 5: ("created", "E"), 6: ("duplicate", "E"),
    }
    final = {r["id"]: (r["title"], r["authour"]) for r in book_ops.catalog_after(state).collect()}
    assert final == {1: ("Dune", "Herbert"), 2: ("A", "B"), 9: ("E", "F")}
