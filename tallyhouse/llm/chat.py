"""Renders a dialogue with any number of speakers as one training text per speaker.

Uses only native Spark expressions, so no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    length,
    lit,
    md5,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from tallyhouse.llm.columns import text_or_empty
from tallyhouse.operators.ordered import running_sum, apply_window_scans
from tallyhouse.sources.scratch import materialize

SYSTEM = "system"


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters used to format a turn. Defaults to ChatML."""

    start: str = "<|im_start|>"
    name: str = " name="
    body: str = "\n"
    end: str = "<|im_end|>"
    gap: str = "\n"

    def header(self, speaker: Column, participant: Column) -> Column:
        role = (
            when(speaker == SYSTEM, SYSTEM)
            .when(speaker == participant, "assistant")
            .otherwise(
                concat_ws(self.name, lit("user"), regexp_replace(speaker, r"\s", "_"))
            )
        )
        return concat(lit(self.start), role, lit(self.body))


def render_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 2**20,
    conv_id_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render each dialogue once per ``participant``, with that participant as the assistant.

    Other speakers become named users, and ``system`` is unchanged. The output columns are
    ``conv_id``, ``participant``, ``part``, ``n_turns``, the rendered ``text``, and ``loss_mask``.
    The mask holds the ``start`` and exclusive ``end``, in code points, of each of the participant's
    messages, including the end marker that the model must learn to generate.

    Dialogues longer than ``part_chars`` characters are split into multiple rows at turn boundaries,
    so no row or task holds an unbounded dialogue. Concatenating the parts in ascending order gives
    the full text.

    Turns are ordered by turn number (nulls last), then speaker, then the MD5 of the text. Duplicate
    rows are kept as repeated turns. Text is rendered verbatim, with null treated as empty. A null
    speaker is an unnamed user and not a participant. A dialogue with no participants is rendered
    once, with a null ``participant``. Rows with a null conversation id form a single dialogue. No
    other columns are read.
    """
    turns = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct(col(conv_id_col).alias("conv_id")).alias("dialogue"),
        col(turn_col).alias("turn"),
        col(speaker_col).cast("string").alias("speaker"),
        text_or_empty(text_col).alias("text"),
    )
    turns_with_parts = materialize(_assign_parts(turns, template, part_chars), "turns")
    expanded = turns_with_parts.join(
        _expand_perspectives(turns_with_parts), ["dialogue", "part"]
    )

    header = template.header(col("speaker"), col("participant"))
    expanded = expanded.withColumn(
        "rendered", concat(header, "text", lit(template.end + template.gap))
    )
    keys = "dialogue", "participant", "part"
    running_length = F.sum(length("rendered")).over(
        Window.partitionBy(*keys).orderBy("place")
    )
    end = running_length - len(template.gap)
    span = struct(
        (end - length("text") - len(template.end)).alias("start"), end.alias("end")
    )
    expanded = expanded.withColumn(
        "span", when(col("speaker") == col("participant"), span)
    )

    sorted_turns = sort_array(collect_list(struct("place", "rendered")))["rendered"]
    rendered = expanded.groupBy(*keys).agg(
        count("*").alias("n_turns"),
        concat_ws("", sorted_turns).alias("text"),
        sort_array(collect_list("span")).alias("loss_mask"),
    )
    return rendered.select("dialogue.conv_id", *rendered.columns[1:])


def _assign_parts(
    turns: DataFrame, template: ChatTemplate, part_chars: int
) -> DataFrame:
    """Add each turn's character offset (``place``) and ``part`` number.

    Offsets refer to the dialogue as rendered with no assistant.
    """
    header = template.header(col("speaker"), lit(None))
    keyed_turns = turns.withColumns(
        {
            "is_unnumbered": col("turn").isNull(),
            "digest": md5("text"),
            "size": length(header) + length("text") + len(template.end + template.gap),
        }
    )
    sort_keys = ["is_unnumbered", "turn", "speaker", "digest"]
    offset = col("through") - col("size")
    return apply_window_scans(
        keyed_turns, ["dialogue"], sort_keys, through=running_sum("size")
    ).select(
        "dialogue",
        call_function("div", offset, lit(part_chars)).alias("part"),
        offset.alias("place"),
        "speaker",
        "text",
    )


def _expand_perspectives(turns: DataFrame) -> DataFrame:
    """Pair each dialogue part with every participant, including those with no turn in that part."""
    speakers = turns.filter(col("speaker") != SYSTEM)
    participants = speakers.select(
        "dialogue", col("speaker").alias("participant")
    ).distinct()
    return (
        turns.select("dialogue", "part")
        .distinct()
        .join(participants, "dialogue", "left")
    )
