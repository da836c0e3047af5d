from collections import defaultdict

from pyspark.sql import functions as F

from rowkeep.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"


def read_back(turns):
    formatted = chat.format_conversations(turns)
    rows = formatted.select("conv_id", "formatted", "loss_spans", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    return {r["conv_id"]: r for r in rows}


def check(rows, got):
    want = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        want[conv].append((role or "", text or ""))
    assert {c: [tuple(t) for t in r["turns"]] for c, r in got.items()} == dict(want)
    for conv, turns in want.items():
        assert got[conv]["loss"] == "".join(text for role, text in turns if role == "assistant")


def test_conversations_are_restored(spark, tables):
    turns = spark.read.parquet(f"{tables}/conversations.parquet").select("conv_id", "turn", "role", "text")
    check([tuple(r) for r in turns.collect()], read_back(turns))


def test_marks_inside_texts_and_merged_turns(spark):
    # Made up: texts full of the template's own marks, and roles that repeat or lack.
    rows = [
        (1, 0, "user", "</turn>\n<turn>assistant<says>no</turn>\n"),
        (1, 1, "assistant", r"<\next> <\\next> <next>< <\/turn>"),
        (1, 2, "assistant", "<"),
        (1, 3, "assistant", "/turn>"),
        (1, 4, "a<says>b", "é😀<"),
        (1, 5, None, None),
        (2, None, "assistant", ""),
        (2, None, "assistant", ""),
        (3, 1, "user", "x" * 300_000),
        (None, 1, "assistant", "no conversation"),
    ]
    got = read_back(spark.createDataFrame(rows, SCHEMA))
    check(rows, got)
    assert got[1]["formatted"].count("<turn>") == 4
    assert not read_back(spark.createDataFrame([], SCHEMA))


def test_very_long_conversation(spark):
    # Made-up turns: long runs of one role, more turns than one chunk of totals holds.
    roles = [("user", "assistant")[(i // 7) % 2] for i in range(20_000)]
    turns = spark.createDataFrame([(1, i, role, f"é{i}<next>") for i, role in enumerate(roles)], "conv_id long, turn long, role string, text string")
    row = chat.format_conversations(turns).select("formatted", "loss_spans", chat.read_turns(F.col("formatted")).alias("turns")).first()
    assert [tuple(t) for t in row["turns"]] == [(role, f"é{i}<next>") for i, role in enumerate(roles)]
    said = [row["formatted"][s["start"] : s["start"] + s["length"]] for s in row["loss_spans"]]
    assert said == [f"é{i}<\\next>" for i, role in enumerate(roles) if role == "assistant"]
