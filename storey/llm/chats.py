"""Chat transcripts rebuilt from event logs and rendered for training.

All steps are DataFrame functions.  A log is partitioned by conversation; the
events of a message are folded in sequence order into its final text, and the
messages of a conversation are rendered as one transcript with a loss mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>\n"
#: Strings that steer chat models; inside a text a backslash after the bracket defuses them.
_CONTROL = r"(/?s>|/?INST\]|\|)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _header(role: Column) -> Column:
    return F.concat(F.lit(OPEN), escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))), F.lit("\n"))


def _role(header: Column) -> Column:
    return F.replace(F.replace(unescape(header), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of ``events(conv_id, message, seq, kind, role, text)``: ``conv_id, message, seq, role, text``.

    Kinds: ``message`` and ``edit`` set the text, ``regenerate`` starts it
    anew, ``delta`` appends to it, ``delete`` removes the message.  Events
    apply by ``seq``; of equal ones those that set a text come first, then by
    role and text.  A null text counts as empty, a null role takes the
    message's first known one.  A message stands where its first event does.
    """
    appends = (F.col("kind") == "delta").alias("appends")
    event = F.struct("seq", appends, F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "kind")
    logs = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(event)).alias("log"))
    last = F.coalesce(F.array_max(F.transform("log", lambda e, i: F.when(~e["appends"], i))), F.lit(0))
    logs = logs.withColumn("last", last)
    live = F.slice("log", F.col("last") + 1, F.size("log"))
    role = F.coalesce(F.get(F.filter(F.transform("log", lambda e: e["role"]), lambda r: r != ""), F.lit(0)), F.lit(""))
    text = F.array_join(F.transform(live, lambda e: e["text"]), "")
    return logs.where(F.get("log", F.col("last"))["kind"] != "delete").select("conv_id", "message", F.get("log", F.lit(0))["seq"].alias("seq"), role.alias("role"), text.alias("text"))


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """One transcript per conversation of ``messages(conv_id, seq, role, text)``: ``conv_id, segments``.

    ``segments`` is an array of ``(text, loss)``; joined, its texts are the
    transcript, and ``loss`` marks what is learnt: the texts of role
    ``learn``.  Messages stand by ``seq``, ties by role and text.  A
    transcript is one value, so a conversation has to fit a row.
    """
    turn = F.struct("seq", "role", "text")
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    parts = F.transform(
        "turns", lambda t: F.array(part(_header(t["role"]), F.lit(False)), part(escape(t["text"]), t["role"] == learn), part(F.lit(CLOSE), F.lit(False)))
    )
    return turns.select("conv_id", F.flatten(parts).alias("segments"))


def read_back(transcripts: DataFrame) -> DataFrame:
    """Turns and learnt text taken from rendered transcripts: ``conv_id, formatted, turns(role, text), loss_text``."""
    formatted = transcripts.select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"))
    turns = F.filter(F.split("formatted", CLOSE), lambda t: t != "")
    end = lambda t: F.instr(t, "\n")  # of the header
    role = lambda t: _role(F.substring(t, F.lit(len(OPEN) + 1), end(t) - len(OPEN) - 1))
    text = lambda t: unescape(F.substring(t, end(t) + 1, F.length(t)))
    read = F.transform(turns, lambda t: F.struct(role(t).alias("role"), text(t).alias("text")))
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return formatted.select("conv_id", "formatted", read.alias("turns"), loss.alias("loss_text"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Formats ``conversations(conv_id, turn, role, text)`` and sums up each transcript as read back.

    Every row is one ``message`` event, also where rows repeat.  Returns
    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``; the first digest covers role, line end, text and line
    end of each turn, the second the learnt text.
    """
    events = conversations.select("conv_id", F.monotonically_increasing_id().alias("message"), F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")
    read = read_back(render(fold_events(events)))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(turns).alias("turns_sha256"), F.length("loss_text").cast("long").alias("loss_chars"),
        digest(F.col("loss_text")).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
