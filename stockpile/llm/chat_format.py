r"""Chat formatting: conversations as marked-up text that parses back to the same turns.

A turn is written as ``<|im_start|>role``, a line break, its text and
``<|im_end|>``. Every rendered turn is parsed again and compared with its
source; where they differ, because the text holds control strings of its own,
the turn is escaped: each ``<|``, ``<\|``, ``<\\|`` ... gains one backslash,
which the parser takes off again. Texts without such strings stay as they are.

Everything is built from Spark's own string and array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """As for texts; line breaks, which end a role, become ``<~``."""
    return F.replace(F.regexp_replace(role, r"<(\\*)([|~])", r"<$1\\$2"), F.lit("\n"), F.lit("<~"))


def unescape_role(role: Column) -> Column:
    return F.regexp_replace(F.replace(role, F.lit("<~"), F.lit("\n")), r"<\\(\\*)([|~])", r"<$1$2")


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""

    def turn(rendered: Column) -> Column:
        role = F.substring_index(rendered, "\n", 1)
        text = F.substring_index(rendered.substr(F.length(role) + 2, F.length(rendered)), END, 1)
        return F.struct(unescape_role(role).alias("role"), unescape_text(text).alias("text"))

    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` text, ``loss_spans`` and ``round_trip``.

    ``loss_spans`` lists where the assistant's texts stand in ``formatted``
    (``start`` from 0, ``length``); ``round_trip`` says that the whole text
    parses back to the source. Rows need ``conv_id``, ``turn``, ``role`` and
    ``text``. NULL roles and texts count as empty, and NULL turns come first;
    rows with the same turn follow by role, then text, and repeated rows are
    turns each. An empty table gives an empty result.
    """
    turns = conversations.select(
        "conv_id", "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    )
    plain = render_turn(F.col("role"), F.col("text"))
    same = parse_turns(plain) == F.array(F.struct("role", "text"))
    turns = turns.withColumn("same", same).select(
        "*",
        F.when(F.col("same"), F.col("role")).otherwise(escape_role(F.col("role"))).alias("safe_role"),
        F.when(F.col("same"), F.col("text")).otherwise(escape_text(F.col("text"))).alias("safe_text"),
    )
    turns = turns.withColumn("rendered", render_turn(F.col("safe_role"), F.col("safe_text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    end = F.sum(F.length("rendered")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = turns.select(
        "conv_id",
        F.struct(
            F.row_number().over(order).alias("place"), "role", "text", "rendered",
            (end - F.length("safe_text") - len(END) - 1).alias("start"),
            F.length("safe_text").alias("length"),
        ).alias("turn"),
    )
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    learned = F.filter("turns", lambda t: t["role"] == LEARNED_ROLE)
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return whole.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["rendered"]), "").alias("formatted"),
        F.transform(learned, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias(
            "loss_spans"
        ),
        source.alias("source"),
    ).select("conv_id", "formatted", "loss_spans", (parse_turns(F.col("formatted")) == F.col("source")).alias("round_trip"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from their text alone.

    ``turns_sha256`` covers each parsed turn's role and text, both closed by a
    line break; ``loss_sha256`` covers the unescaped text of all loss spans.
    """
    turns = parse_turns(F.col("formatted"))
    said = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(
        "loss_spans", lambda s: unescape_text(F.col("formatted").substr((s["start"] + 1).cast("int"), s["length"]))
    )
    sha256 = lambda text: F.sha2(text.cast("binary"), 256)
    return formatted.select(
        "*", F.size(turns).cast("bigint").alias("n_turns"), F.array_join(said, "").alias("said"),
        F.array_join(learned, "").alias("learned"),
    ).select(
        "conv_id", "n_turns", sha256(F.col("said")).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), sha256(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "round_trip",
    )
