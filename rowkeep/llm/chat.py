"""Format conversations for training, with a loss mask, and read them back.

A formatted conversation is a series of blocks::

    <turn>role<says>text</turn>

Adjacent turns of one role share a block; ``<next>`` stands between their texts. Where a
text or role holds one of these marks, a backslash is put behind its ``<`` (one more, if
there are some), so every mark in the output is real and the texts can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARK = r"<(\\*)(/?turn|says|next)>"
_ESCAPED = r"<\\(\\*)(/?turn|says|next)>"
TRAINED_ROLE = "assistant"
NEXT = "<next>"
BLOCK_END = "</turn>\n"
CHUNK = 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _MARK, r"<\\$1$2>")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "<$1$2>")


def _block_head(role: Column) -> Column:
    return F.concat(F.lit("<turn>"), escape(role), F.lit("<says>"))


def _running_totals(numbers: Column) -> Column:
    """For each number, the sum of all up to it.

    Every step of an array aggregation copies the array so far. So totals are first taken
    within chunks and over whole chunks, which keeps very long conversations cheap.
    """

    def totals(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0).cast("long")), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))

    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / CHUNK).cast("int")), lambda i: F.slice(numbers, i * CHUNK + 1, CHUNK))
    before = totals(F.transform(chunks, lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda total, x: total + x)))
    # Totals begin with the zero before the first number.
    return F.flatten(F.zip_with(chunks, F.slice(before, 1, F.size(before) - 1), lambda c, base: F.transform(F.slice(totals(c), 2, F.size(c)), lambda x: x + base)))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, ``formatted`` and ``loss_spans``: start (from 0) and length, in
    characters, of every assistant text. Turns are in the order of ``turn``, nulls first;
    equal ones in that of role and text. A null text or role is empty; rows with a null
    conv_id form one conversation; repeated rows are repeated turns.
    """
    clean = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("turn"))
    sorted_turns = clean.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    # A block begins wherever the role changes, and takes all turns up to the next one.
    role = lambda i: F.get("turns", i)["role"]
    firsts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: ~role(i).eqNullSafe(role(i - 1)))
    begun = sorted_turns.withColumn("firsts", firsts)
    own = lambda first, n: F.slice("turns", first + 1, F.coalesce(F.get("firsts", n + 1), F.size("turns")) - first)
    merged = begun.select("conv_id", F.transform("firsts", own).alias("runs"))
    blocks = merged.select("conv_id", F.transform("runs", lambda run: F.struct(run[0]["role"].alias("role"), F.transform(run, lambda t: escape(t["text"])).alias("texts"))).alias("blocks"))

    def texts_of(block: Column, n: Column) -> Column:
        """Each text's length, how many characters stand between it and the text before, and whether it is learned."""
        head = F.length(_block_head(block["role"])) + F.when(n > 0, len(BLOCK_END)).otherwise(0)
        return F.transform(
            block["texts"],
            lambda text, i: F.struct(F.length(text).cast("long").alias("length"), F.when(i > 0, len(NEXT)).otherwise(head).alias("gap"), (block["role"] == TRAINED_ROLE).alias("trained")),
        )

    whole = F.transform("blocks", lambda b: F.concat(_block_head(b["role"]), F.array_join(b["texts"], NEXT), F.lit(BLOCK_END)))
    joined = blocks.select("conv_id", F.array_join(whole, "").alias("formatted"), F.flatten(F.transform("blocks", texts_of)).alias("texts"))
    placed = joined.withColumn("steps", F.transform("texts", lambda t: t["gap"] + t["length"])).withColumn("ends", _running_totals(F.col("steps")))
    spans = F.zip_with("texts", "ends", lambda t, end: F.when(t["trained"], F.struct((end - t["length"]).alias("start"), t["length"].alias("length"))))
    return placed.select("conv_id", "formatted", F.array_compact(spans).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    blocks = F.slice(F.split(formatted, "</turn>\n"), 1, F.size(F.split(formatted, "</turn>\n")) - 1)

    def turns(block: Column) -> Column:
        role = F.substring_index(F.substr(block, F.lit(len("<turn>") + 1)), "<says>", 1)
        texts = F.split(F.substr(block, F.length(role) + len("<turn><says>") + 1), "<next>")
        return F.transform(texts, lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, restored, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
