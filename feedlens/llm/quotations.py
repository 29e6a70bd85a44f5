"""Conversations from messages that quote what they answer.

Mail and forum archives often keep no reply links, only quoted text. Lines that start with
``>`` are parsed into quote levels. Every unbroken passage is hashed as a whole, by paragraph
and by line, and each hash is joined to the latest earlier message that said just that, so a
quote of a part is found as well as one of a whole message. Following the links up gives each
message its conversation and depth, and the quotes themselves are taken out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import stored

# A phrase is searched in stretches of about this many messages, each in its own task.
STRETCH = 100_000
# Stretches never number more than this, so that their bounds stay a short list.
MAX_STRETCHES = 1000
# Possessive, so that a line of many thousand marks needs no deeper stack.
_MARKS = r"^(?:\s{0,3}+>)++"
# Signs that part the passages of a text, and a passage's level from its words.
_PASSAGE, _WORDS = "\x01", "\x02"


def quote_level(line: Column) -> Column:
    """How many ``>`` a line starts with; up to three spaces may stand before each."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"[^>]", ""))


def parsed_lines(text: Column) -> Column:
    """The lines of ``text`` with their quote ``level`` and their ``words`` without marks."""
    return F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(quote_level(line).alias("level"), F.regexp_replace(line, _MARKS + " ?", "").alias("words")),
    )


def at_level(lines: Column, level: int) -> Column:
    """All parsed lines of one quote level as a text."""
    return F.trim(F.array_join(F.transform(F.filter(lines, lambda line: line["level"] == level), lambda line: line["words"]), "\n"))


def pieces(lines: Column) -> Column:
    """What parsed lines say at each ``level``, as ``words`` regardless of case and white space.

    These are the unbroken passages, their paragraphs and their lines, and for a message's own
    text and its first level also all lines together.
    """

    def joined(line: Column, i: Column) -> Column:
        begins = (i == 0) | (line["level"] != F.get(lines, i - 1)["level"])
        start = F.concat(F.lit(_PASSAGE), line["level"].cast("string"), F.lit(_WORDS))
        return F.concat(F.when(begins, start).otherwise(""), F.translate(line["words"], _PASSAGE + _WORDS, "  "))

    def parts(passage: Column) -> Column:
        level, words = F.substring_index(passage, _WORDS, 1), F.substring_index(passage, _WORDS, -1)
        every = F.concat(F.array(words), F.split(words, r"\n\s*\n"), F.split(words, "\n"))
        return F.transform(every, lambda part: piece(level, part))

    # Pieces stay strings until repeats are gone: strings are told apart by hash, structs pair by pair.
    def piece(level: Column, words: Column) -> Column:
        return F.concat(level, F.lit(_WORDS), F.trim(F.regexp_replace(F.lower(words), r"\s+", " ")))

    def split(text: Column) -> Column:
        return F.struct(F.substring_index(text, _WORDS, 1).alias("level"), F.substring_index(text, _WORDS, -1).alias("words"))

    passages = F.filter(F.split(F.array_join(F.transform(lines, joined), "\n"), _PASSAGE), lambda passage: passage != "")
    whole = [piece(F.lit(str(n)), F.translate(at_level(lines, n), _PASSAGE + _WORDS, "  ")) for n in (0, 1)]
    distinct = F.array_distinct(F.concat(F.flatten(F.transform(passages, parts)), F.array(*whole)))
    return F.filter(F.transform(distinct, split), lambda p: p["words"] != "")


def stretch_of(messages: DataFrame) -> Column:
    """The number of the stretch that a ``message_id`` lies in. Stretches follow each other and
    hold about equally many of the messages, however unevenly the ids are spread."""
    shares = [i / MAX_STRETCHES for i in range(1, MAX_STRETCHES)]
    span = messages.agg(F.count("message_id").alias("n"), F.percentile_approx("message_id", shares).alias("cuts")).first()
    step = max(1, MAX_STRETCHES * STRETCH // max(1, span["n"]))
    cuts = sorted(set((span["cuts"] or [])[step - 1 :: step]))
    if not cuts:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(cut).cast("long") for cut in cuts]), lambda cut: cut < F.col("message_id")))


def reply_links(messages: DataFrame) -> DataFrame:
    """``message_id`` and ``reply_to`` for messages with a quote that is found.

    ``messages`` has ``message_id``, growing with time, and the parsed ``lines``. Of several
    messages that said the same, the latest before the reply counts. A reply that quotes several
    messages answers the one it quotes most of; deeper levels count if nothing above them is
    found. The search runs in stretches of ids, so a phrase that everybody uses is spread over
    many tasks.
    """
    said = messages.withColumn("stretch", stretch_of(messages)).select("message_id", "stretch", F.explode(pieces(F.col("lines"))).alias("piece"))
    every = said.select(
        F.unhex(F.md5("piece.words")).alias("hash"),
        "message_id",
        F.col("piece.level").cast("int").alias("level"),
        F.length("piece.words").alias("chars"),
        "stretch",
    )
    every = stored(every.withColumn("is_said", (F.col("level") == 0).cast("int")), "quoted-pieces")
    original = F.when(F.col("is_said") == 1, F.col("message_id"))
    # A reply sorts before what it says itself, so it never links to its own text.
    before = Window.partitionBy("hash", "stretch").orderBy("message_id", "is_said").rowsBetween(Window.unboundedPreceding, -1)
    near = every.withColumn("near", F.max(original).over(before)).filter("is_said = 0")
    latest = every.filter("is_said = 1").groupBy("hash", "stretch").agg(F.max("message_id").alias("last"))
    # Stretches without originals of a phrase still need the latest one before them.
    needed = every.filter("is_said = 0").select("hash", "stretch").distinct().withColumn("last", F.lit(None).cast("long"))
    earlier = Window.partitionBy("hash").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.unionByName(needed).groupBy("hash", "stretch").agg(F.max("last").alias("last"))
    carried = carried.select("hash", "stretch", F.max("last").over(earlier).alias("far"))
    found = near.join(carried, ["hash", "stretch"], "left").withColumn("reply_to", F.coalesce("near", "far")).filter("reply_to IS NOT NULL")
    shares = found.groupBy("message_id", "level", "reply_to").agg(F.sum("chars").alias("chars"))
    best = F.max(F.struct(-F.col("level"), "chars", "reply_to"))
    return shares.groupBy("message_id").agg(best.alias("best")).select("message_id", F.col("best.reply_to").alias("reply_to"))


def with_threads(links: DataFrame) -> DataFrame:
    """Add ``thread_id``, the message at the top of each chain of replies, and ``depth`` below it.

    Every round doubles how far up a message sees, so a chain of a thousand takes ten rounds.
    Messages that see the top take no part in later rounds.
    """
    rising = links.select("message_id", "reply_to", F.col("reply_to").alias("thread_id"), F.lit(1).alias("depth")).checkpoint()
    done = rising.limit(0)
    while True:
        above = done.unionByName(rising).select(
            F.col("message_id").alias("thread_id"), F.col("thread_id").alias("top"), F.col("depth").alias("more")
        )
        longer = rising.join(above, "thread_id", "left").select(
            "message_id",
            "reply_to",
            F.coalesce("top", "thread_id").alias("thread_id"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("top").isNotNull().alias("moved"),
        )
        longer = longer.checkpoint()
        done = done.unionByName(longer.filter("NOT moved").drop("moved"))
        rising = longer.filter("moved").drop("moved")
        if rising.isEmpty():
            return done


def link_quotations(messages: DataFrame, id_col: str = "message_id", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every message as a turn of a conversation: ``thread_id``, ``depth``, ``message_id``,
    ``reply_to``, ``role`` and ``text`` without quotes.

    Sorted by the first three, a conversation reads in reply order: each turn comes after the
    one it answers. A message without quotes, or whose quote nobody said before, starts a
    conversation of its own. Null texts count as empty. Ids should be unique; rows that share
    one share its links. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    parsed = messages.select(
        F.col(id_col).cast("long").alias("message_id"),
        F.col(role_col).alias("role"),
        parsed_lines(text).alias("lines"),
    )
    links = with_threads(reply_links(parsed.select("message_id", "lines")))
    own = parsed.select("message_id", "role", at_level(F.col("lines"), 0).alias("text"))
    return own.join(links, "message_id", "left").select(
        F.coalesce("thread_id", "message_id").alias("thread_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "message_id",
        "reply_to",
        "role",
        "text",
    )
