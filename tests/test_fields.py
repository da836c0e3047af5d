"""Field rules on hand-made bodies: the edge cases of each rule, checked against the model."""

import datetime as dt

from pyspark.sql import functions as F

import service_model as M
from rowkeep.operators.validate import validate_book_posts, validate_student_requests

JSON = "application/json"
FORM = "application/x-www-form-urlencoded"

# Made-up request bodies covering each rule's edge cases.
ID_CASES = [
    ("7", 7, []), ("7.0", 7, []), ('"7"', 7, []), ('" 7 "', 7, []), ('"+7"', 7, []), ('"007"', 7, []),
    ('"7.0"', 7, []), ('"7."', 7, []), ("0", 0, []), ("-1", -1, []), ("3000000000", 3000000000, []),
    ("7." + "0" * 40, 7, []), ("0." + "0" * 40 + "1", None, ["invalid"]), ("7.5", None, ["invalid"]), ('"1e3"', None, ["invalid"]), ("1e3", None, ["invalid"]),
    ('"0x10"', None, ["invalid"]), ('"abc"', None, ["invalid"]), ('""', None, ["invalid"]),
    ("true", None, ["invalid"]), ("[7]", None, ["invalid"]), ('"1_000"', None, ["invalid"]),
    ("9223372036854775808", None, ["invalid"]), ("9223372036854775807", 9223372036854775807, []),
    ("null", None, ["null"]), ('"\\u0663"', None, ["invalid"]),
]

TITLE_CASES = [
    ('"\\t Dune "', "Dune", []), ("12", "12", []), ('"true"', "true", []), ('""', None, ["blank"]),
    ('"  "', None, ["blank"]), ("true", None, ["invalid"]), ("[]", None, ["invalid"]), ("{}", None, ["invalid"]),
    ('"a\\u0000b"', None, ["null_characters_not_allowed"]), ('"' + "t" * 201 + '"', "t" * 201, []),
    ('"\\u00a0x\\u3000"', "x", []), ('"\\u001cx\\u001f"', "x", []), ("null", None, ["null"]),
]


def _books(spark, payloads):
    df = spark.createDataFrame([(i, JSON, p) for i, p in enumerate(payloads)], "seq long, content_type string, payload string")
    return {r["seq"]: r for r in validate_book_posts(df).collect()}


def test_book_id_rule(spark):
    payloads = ['{"id": %s, "title": "t", "authour": "a"}' % text for text, _, _ in ID_CASES]
    got = _books(spark, payloads)
    for i, (text, value, codes) in enumerate(ID_CASES):
        assert got[i]["id"] == value, text
        assert [e["code"] for e in got[i]["errors"]] == codes, text
        assert M.validate_book(JSON, payloads[i])["errors"] == [("id", c) for c in codes], text


def test_book_title_rule(spark):
    payloads = ['{"id": 1, "title": %s, "authour": "a"}' % text for text, _, _ in TITLE_CASES]
    got = _books(spark, payloads)
    for i, (text, value, codes) in enumerate(TITLE_CASES):
        assert got[i]["title"] == value, text
        assert [(e["field"], e["code"]) for e in got[i]["errors"]] == [("title", c) for c in codes], text


def _students(spark, rows):
    df = spark.createDataFrame(rows, "seq long, op string, content_type string, payload string")
    return {r["seq"]: r for r in validate_student_requests(df).collect()}


def test_student_fields(spark):
    cases = [
        ("create", JSON, '{"id": 1, "first_name": "' + "x" * 20 + '  "}'),
        ("create", JSON, '{"id": 1, "first_name": "' + "\U0001f600" * 20 + '"}'),
        ("create", JSON, '{"id": 1, "first_name": "' + "x" * 21 + '"}'),
        ("create", JSON, '{"id": 1, "first_name": "' + "x" * 21 + '\\u0000"}'),
        ("patch", JSON, '{"last_name": null}'),
        ("patch", JSON, '{"last_name": "  "}'),
        ("patch", JSON, "{}"),
        ("update", JSON, '{"first_name": "Al"}'),
        ("patch", JSON, '{"dob": "2001-02-03"}'),
        ("patch", JSON, '{"dob": "2001-2-3"}'),
        ("patch", JSON, '{"dob": "2001"}'),
        ("patch", JSON, '{"dob": "2001-02-30"}'),
        ("patch", JSON, '{"dob": "0000-01-01"}'),
        ("patch", JSON, '{"dob": "2001-02-03T00:00:00"}'),
        ("patch", JSON, '{"dob": " 2001-02-03"}'),
        ("patch", JSON, '{"dob": ""}'),
        ("patch", JSON, '{"dob": 20010203}'),
        ("patch", FORM, "dob="),
        ("patch", FORM, "last_name=&first_name=A+b%2Bc"),
        ("patch", FORM, "id=7&id=8&first_name=%E9%9B%AA"),
        ("create", FORM, "id=&first_name="),
        ("create", JSON, "{bad"),
        ("create", JSON, "[1]"),
        ("create", JSON, "{}}"),
        ("create", JSON, ""),
        ("create", JSON, '{"id": 1, "id": 2, "first_name": "A", "extra": [1]}'),
        ("create", "application/json; charset=utf-8", '{"id": 3, "first_name": "Cy"}'),
        ("create", " Application/X-WWW-Form-Urlencoded ; x", "id=4&first_name=D%zz"),
    ]
    got = _students(spark, [(i, op, ct, p) for i, (op, ct, p) in enumerate(cases)])
    for i, (op, ct, payload) in enumerate(cases):
        want = M.validate_student(op, ct, payload)
        row = got[i]
        assert [tuple(e) for e in row["errors"]] == want["errors"], (payload, row["errors"])
        assert list(row["set_fields"]) == want["set_fields"], payload
        for name in M.STUDENT_FIELDS:
            assert row[name] == want[name], (payload, name)
    assert got[8]["dob"] == dt.date(2001, 2, 3) and got[9]["dob"] == dt.date(2001, 2, 3)
    assert got[17]["set_fields"] == ["dob"] and got[17]["dob"] is None
    assert got[19]["id"] == 8 and got[19]["first_name"] == "雪"
    assert [tuple(e) for e in got[21]["errors"]] == [("non_field_errors", "parse_error")]
    assert [tuple(e) for e in got[22]["errors"]] == [("non_field_errors", "not_an_object")]
    assert [tuple(e) for e in got[23]["errors"]] == [("non_field_errors", "parse_error")]
    assert got[25]["id"] == 2
    assert got[27]["first_name"] == "D%zz"
    assert [tuple(e) for e in got[3]["errors"]] == [("first_name", "max_length"), ("first_name", "null_characters_not_allowed")]


def test_no_python_in_validation_plan(spark):
    df = spark.createDataFrame([(1, "create", JSON, "{}")], "seq long, op string, content_type string, payload string")
    plan = validate_student_requests(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert validate_student_requests(df).select(F.col("is_valid")).first()[0] is False
