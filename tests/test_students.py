"""Student change-log jobs against the sequential model, on the smallest tables and the odd-rows copy."""

import datetime as dt

import pytest
from duck import rows

import service_model as M
from rowkeep.plans import students as S

COLS = ["seq", "op", "target_id", "content_type", "payload", "actor", "ts", "received_at"]


def _inputs(folder):
    reqs = [dict(zip(COLS, r)) for r in rows(folder, f"SELECT DISTINCT {', '.join(COLS)} FROM student_requests")]
    roster = {r[0]: (r[1], r[2], r[3]) for r in rows(folder, "SELECT id, first_name, last_name, dob FROM student_roster")}
    return roster, reqs


@pytest.fixture(scope="module")
def model(tables):
    roster, reqs = _inputs(tables)
    return (roster, reqs) + M.apply_students(roster, reqs)


def _table(df):
    return {r["id"]: (r["first_name"], r["last_name"], r["dob"]) for r in df.collect()}


def test_outcomes_and_final_roster(spark, tables, model):
    roster, reqs, table, outcomes, _, _ = model
    got = {r["seq"]: (r["op"], r["id"], r["status"]) for r in S.student_request_outcomes(spark, tables).collect()}
    assert got == outcomes
    final = _table(S.student_change_batch(spark, tables))
    assert final == table
    created = sum(1 for o in outcomes.values() if o[2] == "created")
    deleted = sum(1 for o in outcomes.values() if o[2] == "deleted")
    assert len(final) - len(roster) == created - deleted


def test_history_and_reads_in_order(spark, tables, model):
    _, _, _, _, history, retrieves = model
    got = {r["seq"]: (r["id"], r["action"], r["changed"]) for r in S.student_change_history(spark, tables).collect()}
    assert got == {s: (k, a, c) for s, k, a, c in history}
    reads = {
        r["seq"]: ((r["first_name"], r["last_name"], r["dob"]) if r["status"] == "found" else None)
        for r in S.student_retrieve_in_order(spark, tables).collect()
    }
    assert reads == retrieves


@pytest.mark.parametrize("op,job", [("create", S.student_create_batch), ("update", S.student_update_batch), ("patch", S.student_patch_batch)])
def test_single_op_batches(spark, tables, model, op, job):
    roster, reqs = model[0], model[1]
    table, _, _, _ = M.apply_students(roster, [r for r in reqs if r["op"] == op])
    assert _table(job(spark, tables)) == table


def test_delete_batch(spark, tables, model):
    roster, reqs = model[0], model[1]
    gone = {r["target_id"] for r in reqs if r["op"] == "delete"}
    assert _table(S.student_delete_batch(spark, tables)) == {k: v for k, v in roster.items() if k not in gone}


def test_roster_as_of(spark, tables, model):
    roster, reqs = model[0], model[1]
    at = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    early = [r for r in reqs if r["received_at"] < at]
    table, _, _, _ = M.apply_students(roster, early)
    assert _table(S.roster_as_of(spark, tables, at)) == table


def test_rekey_batch(spark, tables, model):
    roster, reqs = model[0], model[1]
    table = dict(roster)
    copied_to = set()
    for r in sorted(reqs, key=lambda r: r["seq"]):
        if r["op"] not in ("update", "patch"):
            continue
        v = M.validate_student(r["op"], r["content_type"], r["payload"])
        new = v["id"] if "id" in v["set_fields"] else None
        if new is None or r["target_id"] is None or new == r["target_id"]:
            continue
        if r["target_id"] not in roster or v["errors"] or new in roster or new in copied_to:
            continue
        src = list(roster[r["target_id"]])
        for i, f in enumerate(("first_name", "last_name", "dob")):
            if f in v["set_fields"]:
                src[i] = v[f]
        table[new] = tuple(src)
        copied_to.add(new)
    assert _table(S.student_rekey_batch(spark, tables)) == table


def test_snapshot_diff_and_key_activity(spark, tables, model):
    roster, _, table, outcomes, _, _ = model
    diff = {r["id"]: (r["change"], list(r["changed_fields"])) for r in S.roster_snapshot_diff(spark, tables).collect()}
    want = {}
    for k in set(roster) | set(table):
        if k not in table:
            want[k] = ("removed", [])
        elif k not in roster:
            want[k] = ("added", [])
        else:
            changed = [f for i, f in enumerate(("first_name", "last_name", "dob")) if roster[k][i] != table[k][i]]
            if changed:
                want[k] = ("changed", changed)
    assert diff == want
    activity = {r["id"]: r for r in S.student_key_activity(spark, tables).collect()}
    keys = {o[1] for o in outcomes.values() if o[1] is not None}
    assert set(activity) == keys
    for k in keys:
        mine = [s for s, o in outcomes.items() if o[1] == k]
        assert activity[k]["n_requests"] == len(mine)
        assert activity[k]["n_succeeded"] == sum(1 for s in mine if outcomes[s][2] in ("created", "updated", "deleted"))
        assert (activity[k]["first_seq"], activity[k]["last_seq"]) == (min(mine), max(mine))
        assert activity[k]["exists_at_end"] == (k in table)


def test_validation_report_matches_model(spark, tables, model):
    reqs = model[1]
    want = set()
    for r in reqs:
        if r["op"] in ("create", "update", "patch"):
            for field, code in M.validate_student(r["op"], r["content_type"], r["payload"])["errors"]:
                want.add((r["seq"], field, code))
    got = {(r["seq"], r["field"], r["code"]) for r in S.validation_error_report(spark, tables).collect()}
    assert got == want


def test_erased_log_leads_to_the_same_roster(spark, tables, model, tmp_path):
    _, reqs, table, outcomes, _, _ = model
    gone = {key for _, key, status in outcomes.values() if status == "deleted"} - set(table)
    got = S.deleted_student_erasure(spark, tables)
    sent = {r["seq"]: r for r in reqs}
    found = {r["seq"]: r for r in got.collect()}
    assert found.keys() == sent.keys() and any(r["erased"] for r in found.values())
    for seq, r in found.items():
        erased = r["op"] in ("create", "update", "patch") and outcomes[seq][1] in gone
        assert r["erased"] == erased and r["payload"] == (None if erased else sent[seq]["payload"])
    (tmp_path / "student_roster.parquet").symlink_to(f"{tables}/student_roster.parquet")
    got.drop("erased").write.parquet(str(tmp_path / "student_requests.parquet"))
    assert _table(S.student_change_batch(spark, str(tmp_path))) == table
    again = {r["seq"]: r["payload"] for r in S.deleted_student_erasure(spark, str(tmp_path)).collect()}
    assert again == {seq: r["payload"] for seq, r in found.items()}
