"""Conversations rebuilt from messages that quote each other.

Lines that start with ``>`` are quoted, one level for each such mark.  Quoted
passages are matched by a hash of their normalised text to the latest earlier
message that wrote them itself, which the quoting message then answers.  Only SQL
functions are used.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.common import stored

MARKS = r"^(?:[ \t]*>)+[ \t]?"
TIME_BLOCKS = 4096
"""Spans of time in which the uses of one passage are ordered apart, so that a very common one is spread."""


def _lines(text: Column) -> Column:
    """(level, body) of every line."""

    def read(line: Column) -> Column:
        marks = F.regexp_extract(line, MARKS, 0)
        return F.struct(F.length(F.translate(marks, " \t", "")).alias("level"), F.substr(line, F.length(marks) + 1).alias("body"))

    return F.transform(F.split(text, "\r?\n"), read)


def own_text(text: Column) -> Column:
    """A message without its quoted lines."""
    own = F.filter(_lines(text), lambda x: x["level"] == 0)
    return F.trim(F.array_join(F.transform(own, lambda x: x["body"]), "\n"), F.lit(" \t\r\n"))


def passages(messages: DataFrame, text: str) -> DataFrame:
    """A row with ``level`` and ``passage`` for every passage of ``text``, in place of the text.

    A passage is a run of lines of one level, ended by a blank line too.  White
    space is made single, so that wrapping lines anew does not change it.
    """
    kept = [c for c in messages.columns if c != text]
    lines = messages.select(*kept, _lines(F.col(text)).alias("_lines"))
    levels = lines.select(*kept, "_lines", F.explode(F.array_distinct(F.transform("_lines", lambda x: x["level"]))).alias("level"))
    of_level = F.transform("_lines", lambda x: F.when(x["level"] == F.col("level"), F.trim(F.regexp_replace(x["body"], r"\s+", " "))).otherwise(""))
    split = levels.select(*kept, "level", F.explode(F.split(F.array_join(of_level, "\n"), "\n{2,}")).alias("passage"))
    return split.withColumn("passage", F.trim(F.translate("passage", "\n", " "))).where("passage <> ''")


def replies(messages: DataFrame, message_id: str, sent: str, text: str) -> DataFrame:
    """(id, parent) for every message that quotes an earlier one.

    Of its quoted passages, the one of the lowest level, then the longest, decides.
    """
    rows = passages(messages.select(F.col(message_id).alias("id"), F.col(sent).alias("sent"), text), text).where("id IS NOT NULL AND sent IS NOT NULL")
    rows = stored(rows.select("id", "sent", "level", F.length("passage").alias("size"), F.xxhash64("passage").alias("hash"), F.crc32(F.col("passage").cast("binary")).alias("check")), "passages")
    first, last = rows.agg(F.min("sent"), F.max("sent")).first()
    width = ((last or 0) - (first or 0)) // TIME_BLOCKS + 1
    rows = rows.withColumn("block", F.floor((F.col("sent") - F.lit(first or 0)) / F.lit(width)).cast("bigint"))
    source = F.when(F.col("level") == 0, F.struct("sent", "id"))
    passage = ["hash", "check", "size"]
    within = Window.partitionBy(*passage, "block").orderBy("sent").rangeBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*passage, "block").agg(F.max(source).alias("latest"))
    before = Window.partitionBy(*passage).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("earlier", F.max("latest").over(before)).drop("latest")
    matched = rows.withColumn("near", F.max(source).over(within)).where("level > 0").join(blocks, [*passage, "block"])
    matched = matched.withColumn("source", F.coalesce("near", "earlier")).where("source IS NOT NULL AND source.id <> id")
    best = F.struct((-F.col("level")).alias("level"), "size", "source.sent", "source.id")
    return matched.groupBy("id").agg(F.max(best).alias("best")).select("id", F.col("best.id").alias("parent"))


def conversations(messages: DataFrame, message_id: str, sent: str, text: str) -> DataFrame:
    """(conversation_id, depth, message_id, parent_id, sent, text) of every message, quotes left out.

    A conversation is named by the message it began with; ordering it by ``depth``
    and ``sent`` puts every reply after what it answers.  ``sent`` is a whole
    number that grows with time.  A message without a known quotation begins a
    conversation, as do those with a null id, time or text.
    """
    parents = stored(replies(messages, message_id, sent, text), "replies")
    # Each pass doubles the distance looked ahead, for the messages that do not yet point at a first one.
    moving, settled = parents.select("id", F.col("parent").alias("ancestor"), F.lit(1).cast("bigint").alias("depth")), []
    while True:
        known = functools.reduce(DataFrame.union, settled, moving)
        step = known.select(F.col("id").alias("ancestor"), F.col("ancestor").alias("next"), F.col("depth").alias("more"))
        ahead = moving.join(step, "ancestor", "left").select(
            "id", F.coalesce("next", "ancestor").alias("ancestor"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNull().alias("first")
        )
        ahead = stored(ahead, "ancestors")
        settled.append(ahead.where("first").drop("first"))
        moving = ahead.where("NOT first").drop("first")
        if moving.isEmpty():
            break
    ahead = functools.reduce(DataFrame.union, settled)
    found = parents.join(ahead, "id").select("id", "parent", "ancestor", "depth")
    rows = messages.select(F.col(message_id).alias("message_id"), F.col(sent).alias("sent"), own_text(F.col(text)).alias("text"))
    return rows.join(found, rows["message_id"] == found["id"], "left").select(
        F.coalesce("ancestor", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
        "message_id", F.col("parent").alias("parent_id"), "sent", "text",
    )
