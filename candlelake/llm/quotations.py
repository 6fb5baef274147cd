"""Build conversations from messages that quote each other.

Replies quote with leading ``>`` marks, one per level. What a reply quotes at the
first level is the own text of the message it answers; deeper levels are what
that message quoted in turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlelake.session import new_run_dir

_MARKS = r"^[ \t]*>(?:[ \t]?>)*"


def _content_hash(text: Column) -> Column:
    """What must agree between a quotation and its original: the text in lower case without white space."""
    return F.sha2(F.regexp_replace(F.lower(text), r"\s+", ""), 256)


def _lines(text: Column) -> Column:
    """The lines of a text with their quote ``level`` (0: own text), quotation marks removed."""
    level = lambda line: F.length(F.regexp_replace(F.regexp_substr(line, F.lit(_MARKS)), "[^>]", ""))
    return F.transform(
        F.split(text, "\r?\n", -1),
        lambda line: F.struct(
            F.coalesce(level(line), F.lit(0)).alias("level"), F.regexp_replace(line, _MARKS + "[ \t]?", "").alias("text")
        ),
    )


def parse_quotations(messages: DataFrame) -> DataFrame:
    """``message_id``, ``sent_at``, ``body`` (the own text) and ``quoted`` (the text of each quote level) of all messages.

    Quoted passages that other lines part are parted by blank lines.
    """
    lines = messages.select("message_id", "sent_at", _lines(F.coalesce("text", F.lit(""))).alias("lines"))
    deepest = F.array_max(F.transform("lines", lambda x: x["level"]))
    of_level = lambda level: F.transform(F.filter("lines", lambda x: x["level"] == level), lambda x: x["text"])
    parted = lambda level: F.array_join(F.transform("lines", lambda x: F.when(x["level"] == level, x["text"]).otherwise("")), "\n")
    passages = lambda level: F.btrim(F.regexp_replace(parted(level), r"\n\s*\n", "\n\n"), F.lit(" \t\r\n"))
    return lines.select(
        "message_id",
        "sent_at",
        F.trim(F.array_join(of_level(F.lit(0)), "\n")).alias("body"),
        F.when(deepest > 0, F.transform(F.sequence(F.lit(1), deepest), passages))
        .otherwise(F.array().cast("array<string>"))
        .alias("quoted"),
    )


def _chain_hash(first: Column, size: Column) -> Column:
    """One hash of ``size`` successive texts of ``hashes``, from place ``first`` on."""
    return F.sha2(F.array_join(F.slice("hashes", first, size), ""), 256)


def _whole_matches(parsed: DataFrame) -> DataFrame:
    """The earlier message that each message quotes whole: ``message_id``, its quote ``level`` and ``parent_id``.

    A text is looked up together with the levels quoted below it, as many as agree: the same
    text can come in many conversations. By itself it stands for the first message that has it.
    """
    texts = F.concat(F.array("body"), "quoted")
    chains = parsed.select("message_id", "sent_at", "body", "quoted", F.transform(texts, _content_hash).alias("hashes"))
    own = chains.where("body <> ''").select("hashes", F.struct("sent_at", "message_id").alias("at"), F.explode(F.sequence(F.lit(1), F.size("hashes"))).alias("size"))
    originals = own.select(_chain_hash(F.lit(1), F.col("size")).alias("hash"), "at").groupBy("hash").agg(F.min("at").alias("original"))

    quoted = chains.select("message_id", "sent_at", "hashes", F.posexplode("quoted").alias("level", "passage")).where("passage <> ''")
    rest = F.size("hashes") - F.col("level") - 1
    # Doubling sizes keep the number of look-ups small in deep quotations.
    sizes = F.filter(F.array(*(F.lit(1 << k) for k in range(31))), lambda size: size < rest)
    quoted = quoted.withColumn("size", F.explode(F.concat(sizes, F.array(rest))))
    quoted = quoted.select("message_id", "sent_at", "level", "size", _chain_hash(F.col("level") + 2, F.col("size")).alias("hash"))
    found = quoted.join(originals, "hash").where(F.struct("sent_at", "message_id") > F.col("original"))
    nearest = found.groupBy("message_id").agg(F.min(F.struct("level", -F.col("size"), "original.message_id")).alias("nearest"))
    return nearest.select("message_id", "nearest.level", F.col("nearest.message_id").alias("parent_id"))


def _pieces(text: Column) -> Column:
    """The distinct lines and paragraphs of a text: ``hash`` and ``size`` without white space."""
    pieces = F.concat(F.split(text, "\n"), F.split(text, r"\n\s*\n"))
    solid = F.transform(pieces, lambda x: F.regexp_replace(F.lower(x), r"\s+", ""))
    return F.transform(F.array_distinct(F.filter(solid, lambda x: x != "")), lambda x: F.struct(F.sha2(x, 256).alias("hash"), F.length(x).alias("size")))


def _partial_matches(parsed: DataFrame, replies: DataFrame) -> DataFrame:
    """The earlier message that covers most of what each of the ``replies`` quotes at the first level: ``message_id`` and ``part_of``."""
    wanted = replies.select("message_id", "sent_at", F.explode(_pieces(F.col("quoted")[0])).alias("piece")).select("message_id", "sent_at", "piece.*")
    known = parsed.select(F.struct("sent_at", "message_id").alias("at"), F.explode(_pieces(F.col("body"))).alias("piece"))
    known = known.select(F.col("piece.hash").alias("hash"), "at").groupBy("hash").agg(F.min("at").alias("original"))
    found = wanted.join(known, "hash").where(F.struct("sent_at", "message_id") > F.col("original"))
    covered = found.groupBy("message_id", "original").agg(F.sum("size").alias("size"))
    return covered.groupBy("message_id").agg(F.min(F.struct(-F.col("size"), "original"))["original"]["message_id"].alias("part_of"))


def _roots(parents: DataFrame, base: str) -> DataFrame:
    """The first message of every message's conversation and its distance, by doubling the steps up each round.

    ``parents`` has ``message_id`` and ``parent_id``; a parent was sent before its replies, so there are no cycles.
    """
    spark = parents.sparkSession
    first = F.col("parent_id").isNull()
    now = parents.select(
        "message_id",
        F.coalesce("parent_id", "message_id").alias("up"),
        F.when(first, 0).otherwise(1).cast("long").alias("depth"),
        first.alias("done"),
    )
    number = 0
    while True:
        now.write.parquet(f"{base}/roots-{number}")
        now = spark.read.schema("message_id long, up long, depth long, done boolean").parquet(f"{base}/roots-{number}")
        open_ones = now.where("NOT done").select("message_id", "up", "depth")
        if open_ones.isEmpty():
            return now.select("message_id", F.col("up").alias("conversation_id"), "depth")
        # First messages are not looked up, so a popular one attracts no rows.
        above = now.where("depth > 0").select(F.col("message_id").alias("up"), F.col("up").alias("top"), F.col("depth").alias("more"))
        moved = open_ones.join(above, "up", "left").select(
            "message_id",
            F.coalesce("top", "up").alias("up"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("more").isNull().alias("done"),
        )
        now = now.where("done").unionByName(moved)
        number += 1


def build_conversations(messages: DataFrame) -> DataFrame:
    """Link every reply to the message that it quotes and give each conversation its order, without quotations.

    Needs ``message_id`` (long), ``sent_at`` (any ordered type) and ``text``; other
    columns are ignored. A quoted passage and an own text match when they agree but for case and white
    space. The first-level passage names the answered message; if no message has that whole text, the one
    that covers most of its lines and paragraphs does, and if there is none, the next deeper level that is found. Of
    several messages with the same text, the one that quotes the same deeper levels is the original, else the
    first one sent. A message only answers earlier ones.

    Returns one row per message: ``message_id``, ``conversation_id`` (its first message),
    ``parent_id`` (NULL for first messages), ``depth`` (replies between it and the first
    message), ``position`` (a sortable key: conversations in order of ``conversation_id``, then by depth, time and id), ``n_quoted`` (its quote
    levels) and ``body``. A NULL or empty text has an empty body and starts its own conversation. Rows
    without ``message_id`` are left out, as nothing can refer to them. Rows that share one are one message: the
    first sent counts, and of several at that time the first by text.
    """
    spark = messages.sparkSession
    base = new_run_dir(spark, "quotations")
    messages = messages.select(F.col("message_id").cast("long"), "sent_at", F.col("text").cast("string"))
    first = F.min(F.struct("sent_at", "text"))
    messages = messages.where("message_id IS NOT NULL").groupBy("message_id").agg(first.alias("first")).select("message_id", "first.*")
    parsed = parse_quotations(messages)
    parsed.write.parquet(f"{base}/parsed")
    parsed = spark.read.schema(parsed.schema).parquet(f"{base}/parsed")

    _whole_matches(parsed).write.parquet(f"{base}/whole")
    whole = spark.read.schema("message_id long, level int, parent_id long").parquet(f"{base}/whole")
    parents = whole.select("message_id", "parent_id")
    replies = parsed.where("size(quoted) > 0").where(F.get("quoted", F.lit(0)) != "")
    replies = replies.join(whole.where("level = 0"), "message_id", "left_anti")
    if not replies.isEmpty():
        both = parents.join(_partial_matches(parsed, replies), "message_id", "full")
        parents = both.select("message_id", F.coalesce("part_of", "parent_id").alias("parent_id"))
    linked = parsed.select("message_id").join(parents, "message_id", "left")
    linked.write.parquet(f"{base}/parents")
    linked = spark.read.schema("message_id long, parent_id long").parquet(f"{base}/parents")

    return (
        parsed.join(linked, "message_id")
        .join(_roots(linked, base), "message_id")
        .select(
            "message_id",
            "conversation_id",
            "parent_id",
            "depth",
            F.struct("conversation_id", "depth", "sent_at", "message_id").alias("position"),
            F.size("quoted").alias("n_quoted"),
            "body",
        )
    )
