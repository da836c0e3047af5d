"""Version history, lost updates and change counts against a replay of the log, one request at a time."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from duck import rows

import service_model as M
from rowkeep.plans import books
from rowkeep.plans import students as S

COLS = ["seq", "op", "target_id", "content_type", "payload", "ts", "received_at"]
VALUES = ("first_name", "last_name", "dob")


def _utc(at):
    return at.replace(tzinfo=dt.timezone.utc) if at is not None and at.tzinfo is None else at


def _text(value):
    return None if value is None else str(value)


@pytest.fixture(scope="module")
def replay(tables):
    """(versions, lost updates, changes per day and field)."""
    reqs = [dict(zip(COLS, r)) for r in rows(tables, f"SELECT DISTINCT {', '.join(COLS)} FROM student_requests")]
    roster = {r[0]: r[1:] for r in rows(tables, "SELECT id, first_name, last_name, dob FROM student_roster")}
    outcomes = M.apply_students(roster, reqs)[1]
    table = {k: dict(zip(VALUES, v)) for k, v in roster.items()}
    writer = defaultdict(dict)
    versions = {k: [[*v, None, None, None, None]] for k, v in roster.items()}
    lost, counts = set(), Counter()
    for r in sorted(reqs, key=lambda r: r["seq"]):
        seq, at = r["seq"], r["received_at"]
        _, key, status = outcomes.get(seq, (None, None, None))
        if status not in ("created", "updated", "deleted"):
            continue
        altered = []
        if status != "deleted":
            sent = M.validate_student(r["op"], r["content_type"], r["payload"])
            names = VALUES if status == "created" else [n for n in VALUES if n in sent["set_fields"]]
            row = table[key] if status == "updated" else dict.fromkeys(VALUES)
            for n in names:
                if status == "updated" and row[n] != sent[n]:
                    altered.append(n)
                    counts[at.astimezone(dt.timezone.utc).date(), n] += 1
                    by = writer[key].get(n)
                    if by and r["ts"] is not None and by[1] > r["ts"]:
                        lost.add((seq, n, key, by[0], _text(row[n]), _text(sent[n])))
                row[n] = sent[n]
                writer[key][n] = (seq, at)
            table[key] = row
        else:
            writer.pop(key, None)
        if status == "updated" and not altered:
            continue
        own = versions.setdefault(key, [])
        if status != "created":
            own[-1][4], own[-1][6] = seq, at
        if status != "deleted":
            own.append([*table[key].values(), seq, None, at, None])
    return {(k, i + 1, *v) for k, own in versions.items() for i, v in enumerate(own)}, lost, dict(counts)


def test_version_history(spark, tables, replay):
    found = S.student_version_history(spark, tables).collect()
    got = {(*r[:-2], _utc(r["valid_from"]), _utc(r["valid_to"])) for r in found}
    assert len(found) == len(got)
    assert got == replay[0]


def test_lost_updates(spark, tables, replay):
    found = [tuple(r) for r in S.student_lost_updates(spark, tables).collect()]
    assert len(found) == len(set(found))
    assert set(found) == replay[1]


def test_field_change_counts(spark, tables, replay):
    assert {(r["day"], r["field"]): r["n_changes"] for r in S.student_field_change_counts(spark, tables).collect()} == replay[2]


def test_book_validation_errors(spark, tables):
    want = set()
    for seq, kind, payload in rows(tables, "SELECT DISTINCT seq, content_type, payload FROM book_posts"):
        checked = M.validate_book(kind, payload)
        want |= {(seq, checked["id"], field, code) for field, code in checked["errors"]}
    assert {tuple(r) for r in books.book_post_validation_errors(spark, tables).collect()} == want


def test_duplicate_titles(spark, tables, tmp_path):
    stored = rows(tables, "SELECT id, title, authour FROM book_catalog")
    # Made up for the test: the first book again, in capitals and with odd spaces.
    top, (_, title, author) = max(r[0] for r in stored) + 1, stored[0]
    stored.append((top, f"　{title.upper()}\x1f", author.replace(" ", "  \t")))
    spark.createDataFrame(stored, "id long, title string, authour string").write.parquet(f"{tmp_path}/book_catalog.parquet")
    groups = defaultdict(list)
    for i, t, a in stored:
        groups[" ".join(t.lower().split()), " ".join(a.lower().split())].append((i, t, a))
    want = {(*b, min(own)[0], len(own)) for own in groups.values() if len(own) > 1 for b in own}
    assert any(r[0] == top for r in want)
    assert {tuple(r) for r in books.book_duplicate_titles(spark, str(tmp_path)).collect()} == want
