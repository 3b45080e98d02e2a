"""Formatting conversations as training text, with a mask of what the model learns to say.

A message is a list of typed parts: text, image, audio or document. Each part is visited in
order and becomes text: its own, or a placeholder for the attachment, whose reference and
expanded token count are recorded. A turn is then

    <|turn|>ROLE
    TEXT<|end|>

Control strings inside roles and texts are escaped and come back unchanged: ``&`` is
written ``&amp;`` and ``<|`` is written ``&lt;|``. The result is a list of segments, each
wholly under the loss mask or not; only assistants' texts are. Turns are ordered by number,
then role and text; NULL roles and texts are empty. One conversation is one row of output,
so it is gathered in one task and must fit there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens that a part's placeholder stands for, per unit: image tile, second of audio, page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}
PART = "struct<type:string,text:string,ref:string,units:int>"

START, END = "<|turn|>", "<|end|>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;|"), F.lit("<|")), F.lit("&amp;"), F.lit("&"))


def text_part(text: Column) -> Column:
    """A message of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(0).alias("units")))


def _body(parts: Column) -> Column:
    """The parts as one text; parts of unknown type are left out."""
    attached = lambda p: F.concat(F.lit("<|"), p["type"], F.lit("|>"))
    shown = lambda p: F.when(p["type"] == "text", escape(F.coalesce(p["text"], F.lit("")))).when(p["type"].isin(*TOKENS_PER_UNIT), attached(p))
    return F.array_join(F.transform(parts, shown), "")


def _attachments(parts: Column) -> Column:
    """The reference and token count of each attached part, in the order of the placeholders."""
    each = F.create_map(*[F.lit(x) for kv in TOKENS_PER_UNIT.items() for x in kv])
    one = lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), (F.coalesce(p["units"], F.lit(1)) * F.element_at(each, p["type"])).alias("tokens"))
    return F.transform(F.filter(parts, lambda p: p["type"].isin(*TOKENS_PER_UNIT)), one)


def format_conversations(messages: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts") -> DataFrame:
    """``(id, segments, attachments)`` per conversation from rows of messages."""
    who = F.replace(escape(F.coalesce(F.col(role), F.lit(""))), F.lit("\n"), F.lit("&nl;"))
    body = F.coalesce(_body(F.col(parts)), F.lit(""))
    turns = messages.select(
        F.col(id), F.struct(F.col(turn).alias("turn"), who.alias("role"), body.alias("body"), F.coalesce(_attachments(F.col(parts)), F.array()).alias("attachments")).alias("_t")
    )
    grouped = turns.groupBy(id).agg(F.sort_array(F.collect_list("_t")).alias("_turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    lines = lambda t: F.array(
        segment(F.concat(F.lit(START), t["role"], F.lit("\n")), F.lit(False)),
        segment(t["body"], t["role"] == "assistant"),
        segment(F.lit(END), F.lit(False)),
    )
    return grouped.select(
        id, F.flatten(F.transform("_turns", lines)).alias("segments"), F.flatten(F.transform("_turns", lambda t: t["attachments"])).alias("attachments")
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The (role, text) pairs that a formatted text was made from."""
    marked = F.array_remove(F.split(text, r"\Q" + END + r"\E", -1), "")
    role = lambda t: F.replace(F.substring_index(t, "\n", 1), F.lit("&nl;"), F.lit("\n"))
    pair = lambda t: F.struct(
        unescape(F.substr(role(t), F.lit(len(START) + 1))).alias("role"),
        unescape(F.substr(t, F.length(F.substring_index(t, "\n", 1)) + 2)).alias("text"),
    )
    return F.transform(marked, pair)


def conversation_digests(formatted: DataFrame, id: str = "conv_id") -> DataFrame:
    """Counts and digests of what formatted conversations hold, read back from the output."""
    text = formatted.select(id, "segments", formatted_text(F.col("segments")).alias("_text"))
    turns = text.withColumn("_turns", read_turns(F.col("_text")))
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return turns.withColumn("_learnt", learnt).select(
        id,
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("_learnt").cast("long").alias("loss_chars"),
        F.sha2("_learnt", 256).alias("loss_sha256"),
        F.length("_text").cast("long").alias("formatted_chars"),
    )
