"""Render conversations as training examples, one per participant perspective."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtide.llm.corpus import text_or_empty
from feedtide.llm.workspace import materialize_shared
from feedtide.operators.joins import choose_join_strategy, lookup_join
from feedtide.operators.running import sum_before, with_running

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
PART_CHARS = 1 << 20

# Per-turn overhead added to the text length when computing the size of a part.
_TURN_CHARS = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers. A turn is rendered as ``begin``, role, newline, text, ``end``, newline."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape each marker in ``text`` by inserting a space, to prevent turn injection."""
        for marker in (self.begin, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def render_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``. Other
    participants appear as ``user name=<speaker>``; ``system`` keeps its role and gets no
    perspective. Output rows have ``conv_id``, ``part``, ``perspective``, ``n_turns``,
    ``n_own_turns``, the rendered ``text`` and ``loss_spans``: the ``start`` and ``end`` code point
    offsets of each assistant message, including the end marker. All other text is masked.

    Conversations are split at turn boundaries into a new ``part`` every ``part_chars`` characters,
    so none has to fit in a single task. Every part is rendered for every participant in the whole
    conversation; ``loss_spans`` is empty if the participant has no turns in that part.

    Null text is treated as empty and a null speaker becomes ``unknown``. Null turn numbers sort
    last, ties are broken by speaker and text, and duplicate rows are kept. Rows with a null
    ``conv_id`` are dropped.
    """
    valid_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        F.coalesce(F.col(speaker_col).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        text_or_empty().alias("text"),
    )
    speakers = (
        valid_turns.filter(F.col("speaker") != SYSTEM)
        .select("conv_id", "speaker")
        .distinct()
    )
    participants = materialize_shared(
        speakers.toDF("conv_id", "perspective"), "participants"
    )
    perspective_turns = lookup_join(
        _assign_parts(valid_turns, part_chars), participants, ["conv_id"]
    )
    return _assemble_conversations(_render_turns(perspective_turns, template))


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("speaker"), F.asc("text")]


def _assign_parts(turns: DataFrame, part_chars: int) -> DataFrame:
    """Add the ``part`` column, sorting only the conversations that exceed ``part_chars``."""
    turn_size = F.length("text") + _TURN_CHARS
    totals = turns.groupBy("conv_id").agg(F.sum(turn_size).alias("n_chars"))
    long_convs = materialize_shared(
        totals.filter(F.col("n_chars") > part_chars), "long-conversations"
    )
    if long_convs.isEmpty():
        return turns.withColumn("part", F.lit(0).cast("long"))
    joined = choose_join_strategy(long_convs)(turns, long_convs, ["conv_id"], "left")
    is_long = F.col("n_chars").isNotNull()
    with_offsets = with_running(
        joined.filter(is_long), ["conv_id"], _turn_order(), before=sum_before(turn_size)
    )
    return with_offsets.unionByName(
        joined.filter(~is_long), allowMissingColumns=True
    ).select(*turns.columns, F.floor(F.zeroifnull("before") / part_chars).alias("part"))


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add each turn's rendered ``line``, its ``end`` offset in the output and its loss ``span``."""
    is_assistant = F.col("speaker") == F.col("perspective")
    speaker_name = F.regexp_replace(template.defused(F.col("speaker")), r"(?U)\s", "_")
    role = (
        F.when(is_assistant, "assistant")
        .when(F.col("speaker") == SYSTEM, SYSTEM)
        .otherwise(F.concat(F.lit("user name="), speaker_name))
    )
    window = Window.partitionBy("conv_id", "part", "perspective").orderBy(
        *_turn_order()
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    body_end = F.col("end") - 1
    span = F.struct((body_end - F.length("body")).alias("start"), body_end.alias("end"))
    return (
        turns.withColumn(
            "body", F.concat(template.defused(F.col("text")), F.lit(template.end))
        )
        .withColumn(
            "line",
            F.concat(F.lit(template.begin), role, F.lit("\n"), "body", F.lit("\n")),
        )
        .withColumn("end", F.sum(F.length("line")).over(running_window))
        .withColumn("span", F.when(is_assistant, span))
    )


def _assemble_conversations(lines: DataFrame) -> DataFrame:
    sorted_lines = F.sort_array(F.collect_list(F.struct("end", "line")))
    return lines.groupBy("conv_id", "part", "perspective").agg(
        F.count("*").alias("n_turns"),
        F.count("span").alias("n_own_turns"),
        F.array_join(sorted_lines["line"], "").alias("text"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )
