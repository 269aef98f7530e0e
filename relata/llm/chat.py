r"""Chat transcripts as single texts that parse back to exactly their turns.

The grammar of a transcript is a sequence of turns::

    [INST] role
    text</s>

Roles are percent-encoded, so they hold no line break or bracket. Control
strings (``<s>``, ``</s>``, ``[INST]``, ``[/INST]``) may not stand in a text.
Each turn is rendered as it is and parsed again; where the parser rejects it
or recovers something else, its text is escaped and the result parsed again.
Escaping puts a backslash behind the first bracket of every control string,
escaped ones included, and parsing takes one away, so any text survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "[INST] "
TURN_END = "</s>"
TRAINED_ROLE = "assistant"
_CONTROL_REST = r"/?(?:s>|INST\])"
_CONTROL = r"[<\[]" + _CONTROL_REST


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)(?=" + _CONTROL_REST + ")", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\(?=" + _CONTROL_REST + ")", "$1")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"), text, F.lit(TURN_END))


def _parse(turn: Column) -> Column:
    """Role and text of a rendered turn without its end mark; NULL if it breaks the grammar."""
    line_end = F.instr(turn, "\n")
    role = F.substring(turn, F.lit(len(TURN_START) + 1), line_end - len(TURN_START) - 1)
    text = F.substring(turn, line_end + 1, F.length(turn))
    valid = F.startswith(turn, F.lit(TURN_START)) & (line_end > 0) & ~F.rlike(text, F.lit(_CONTROL))
    return F.when(valid, F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text")))


def render_turns(turns: DataFrame) -> DataFrame:
    """Adds ``rendered`` to ``turns(role, text)``: each turn in the grammar, escaped only where it has to be."""

    def comes_back(rendered: Column) -> Column:
        body = F.substring(rendered, F.lit(1), F.length(rendered) - len(TURN_END))
        return F.coalesce(_parse(body) == F.struct("role", "text"), F.lit(False))

    role, text = F.col("role"), F.col("text")
    return (
        turns.withColumn("plain", _render(role, text))
        .withColumn("rendered", F.when(comes_back(F.col("plain")), F.col("plain")).otherwise(_render(role, escape(text))))
        .withColumn(
            "rendered",
            F.when(comes_back(F.col("rendered")), F.col("rendered")).otherwise(
                F.raise_error(F.lit("a turn does not survive formatting"))
            ),
        )
        .drop("plain")
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted``: the transcript of every conversation in ``turns(conv_id, turn, role, text)``.

    Turns stand in the order of ``turn``; equal numbers are ordered by role
    and text, and repeated rows repeat their turn. NULL roles and texts are
    empty. A transcript is one value, so one conversation must fit in memory.
    Other columns are ignored.
    """
    empty = F.lit("")
    rows = turns.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    return (
        render_turns(rows)
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", "rendered"))).alias("turns"))
        .select("conv_id", F.array_join(F.col("turns.rendered"), "").alias("formatted"))
    )


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``turns``, an array of role, text and ``trained``.

    ``trained`` marks the text that a model learns to write. Text that breaks
    the grammar fails the job.
    """
    bodies = F.split("formatted", TURN_END)
    turn = lambda body: F.coalesce(_parse(body), F.raise_error(F.lit("not a chat transcript")))
    parsed = F.transform(F.slice(bodies, F.lit(1), F.size(bodies) - 1), turn)
    marked = F.transform(parsed, lambda t: F.struct(t["role"], t["text"], (t["role"] == TRAINED_ROLE).alias("trained")))
    return formatted.select("conv_id", "formatted", marked.alias("turns"))


def conversation_summary(turns: DataFrame) -> DataFrame:
    """Formats conversations and describes what is read back from each transcript: sizes and digests."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: t["text"]), "")
    return (
        parse_conversations(format_conversations(turns))
        .withColumn("learned", learned)
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("learned").cast("bigint").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("bigint").alias("formatted_chars"),
        )
    )
