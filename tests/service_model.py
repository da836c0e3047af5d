"""A sequential, pure-Python model of the record service, used as a test oracle.

It applies requests one at a time with dictionaries, the way the service would,
so the Spark jobs (which never loop over requests) can be checked against it on
small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import urllib.parse

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
INTEGER = re.compile(r"\A([+-]?[0-9]+)(?:\.0*)?\Z")
DATE = re.compile(r"\A(?!0000)([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\Z")


class Num:
    def __init__(self, text):
        self.text = text


def _reject(_):
    raise ValueError("constant")


def parse_json_body(payload):
    """(error, fields) where fields maps name -> (kind, raw)."""
    try:
        value = json.loads(
            payload,
            object_pairs_hook=lambda pairs: dict(pairs),
            parse_int=Num,
            parse_float=Num,
            parse_constant=_reject,
        )
    except (ValueError, RecursionError):
        return "parse_error", {}
    if not isinstance(value, dict):
        return "not_an_object", {}
    fields = {}
    for k, v in value.items():
        if v is None:
            fields[k] = ("null", None)
        elif isinstance(v, bool):
            fields[k] = ("boolean", "true" if v else "false")
        elif isinstance(v, str):
            fields[k] = ("string", v)
        elif isinstance(v, Num):
            fields[k] = ("number", v.text)
        elif isinstance(v, list):
            fields[k] = ("array", None)
        else:
            fields[k] = ("object", None)
    return None, fields


def form_decode(text):
    return urllib.parse.unquote(text.replace("+", " "), errors="replace")


def parse_form_body(payload):
    fields = {}
    for piece in payload.split("&"):
        if piece == "":
            continue
        name, eq, value = piece.partition("=")
        fields[form_decode(name)] = ("string", form_decode(value) if eq else "")
    return None, fields


def is_form(content_type):
    if content_type is None:
        return False
    return content_type.split(";")[0].strip().lower() == "application/x-www-form-urlencoded"


def parse_body(content_type, payload):
    if payload is None:
        return "json", None, {}
    if is_form(content_type):
        return ("form",) + parse_form_body(payload)
    return ("json",) + parse_json_body(payload)


def strip(s):
    return s.strip(WS)


def check_text(f, max_length=None, nullable=False, allow_blank=False):
    kind, raw = f
    if kind == "null":
        return (None, []) if nullable else (None, ["null"])
    if kind in ("boolean", "array", "object"):
        return None, ["invalid"]
    s = strip(raw)
    if s == "":
        return ("", []) if allow_blank else (None, ["blank"])
    codes = []
    if max_length is not None and len(s) > max_length:
        codes.append("max_length")
    if "\x00" in s:
        codes.append("null_characters_not_allowed")
    return (None if codes else s), codes


def check_int(f):
    kind, raw = f
    if kind == "null":
        return None, ["null"]
    if kind in ("string", "number"):
        m = INTEGER.match(strip(raw))
        if m:
            v = int(m.group(1))
            if -(2**63) <= v < 2**63:
                return v, []
    return None, ["invalid"]


def check_date(f, form):
    kind, raw = f
    if kind == "null" or (form and raw == ""):
        return None, []
    if kind == "string":
        m = DATE.match(raw)
        if m:
            try:
                return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3))), []
            except ValueError:
                pass
    return None, ["invalid"]


def validate_book(content_type, payload):
    fmt, err, fields = parse_body(content_type, payload)
    if err:
        return {"id": None, "title": None, "authour": None, "errors": [("non_field_errors", err)]}
    out, errors = {}, []
    for name in ("id", "title", "authour"):
        if name not in fields:
            out[name], codes = None, ["required"]
        elif name == "id":
            out[name], codes = check_int(fields[name])
        else:
            out[name], codes = check_text(fields[name])
        errors += [(name, c) for c in codes]
    out["errors"] = sorted(errors)
    return out


STUDENT_FIELDS = ("id", "first_name", "last_name", "dob")


def validate_student(op, content_type, payload):
    fmt, err, fields = parse_body(content_type, payload)
    out = {n: None for n in STUDENT_FIELDS}
    out["set_fields"] = []
    if err:
        out["errors"] = [("non_field_errors", err)]
        return out
    errors = []
    for name in STUDENT_FIELDS:
        if name not in fields:
            if name in ("id", "first_name") and op != "patch":
                errors.append((name, "required"))
            continue
        f = fields[name]
        if name == "id":
            v, codes = check_int(f)
        elif name == "first_name":
            v, codes = check_text(f, max_length=20)
        elif name == "last_name":
            v, codes = check_text(f, max_length=20, nullable=True, allow_blank=True)
        else:
            v, codes = check_date(f, fmt == "form")
        if codes:
            errors += [(name, c) for c in codes]
        else:
            out[name] = v
            out["set_fields"].append(name)
    out["errors"] = sorted(errors)
    return out


def apply_books(catalog, posts):
    """catalog: {id: (title, authour)}; posts: list of (seq, content_type, payload) distinct.

    Returns (final catalog, outcomes {seq: (id, status, n_errors, reply)}).
    """
    table = dict(catalog)
    outcomes = {}
    for seq, ct, payload in sorted(posts):
        v = validate_book(ct, payload)
        key = v["id"]
        if v["errors"]:
            status = "invalid"
        elif key in table:
            status = "duplicate"
        else:
            status = "created"
            table[key] = (v["title"], v["authour"])
        outcomes[seq] = (key, status, len(v["errors"]), table.get(key) if key is not None else None)
    return table, outcomes


def apply_students(roster, requests, allow_rekey=False):
    """roster: {id: (first, last, dob)}; requests: distinct dict rows with seq, op, target_id, content_type, payload.

    Returns (final roster, outcomes {seq: (op, id, status)}, history list, retrieves {seq: row or None}).
    """
    table = dict(roster)
    outcomes, history, retrieves = {}, [], {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        op, seq, target = r["op"], r["seq"], r["target_id"]
        if op == "retrieve":
            retrieves[seq] = table.get(target) if target is not None else None
            continue
        if op not in ("create", "update", "patch", "delete"):
            continue
        if op == "delete":
            if target in table:
                del table[target]
                outcomes[seq] = (op, target, "deleted")
                history.append((seq, target, "deleted", None))
            else:
                outcomes[seq] = (op, target, "not_found")
            continue
        v = validate_student(op, r["content_type"], r["payload"])
        valid = not v["errors"]
        if op == "create":
            key = v["id"]
            if not valid:
                status = "invalid"
            elif key in table:
                status = "duplicate"
            else:
                status = "created"
                table[key] = (v["first_name"], v["last_name"], v["dob"])
                history.append((seq, key, "added", None))
            outcomes[seq] = (op, key, status)
            continue
        if target is None or target not in table:
            outcomes[seq] = (op, target, "not_found")
            continue
        body_id = v["id"] if "id" in v["set_fields"] else None
        rekey = body_id is not None and body_id != target
        if not valid or (rekey and body_id in table):
            outcomes[seq] = (op, target, "invalid")
            continue
        old = table[target]
        new = list(old)
        for i, name in enumerate(("first_name", "last_name", "dob")):
            if name in v["set_fields"]:
                new[i] = v[name]
        new = tuple(new)
        if rekey:
            if allow_rekey:
                table[body_id] = new
                outcomes[seq] = (op, target, "copied")
            else:
                outcomes[seq] = (op, target, "rekey_unsupported")
            continue
        table[target] = new
        outcomes[seq] = (op, target, "updated")
        changed = [n for i, n in enumerate(("first_name", "last_name", "dob")) if old[i] != new[i]]
        history.append((seq, target, "changed", ",".join(changed)))
    return table, outcomes, history, retrieves
