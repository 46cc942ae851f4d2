"""Chat formatting by prefix-target expansion, built from SQL functions.

Every assistant turn becomes one example: all preceding turns are its context, and the loss mask
covers only that reply. A turn is formatted as `### role: text</turn>` followed by a newline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordergate.llm.frames import shuffle_partitions, sanitize_text

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"

# Escape backslashes, any # preceded by ##, and the slash in </turn>, so that no delimiter appears
# inside a text. In roles, also escape a space that follows a colon.
_TEXT_ESCAPE_PATTERN = r"\\|(?<=##)#|(?<=<)/(?=turn>)"
_ROLE_ESCAPE_PATTERN = rf"{_TEXT_ESCAPE_PATTERN}|(?<=:) "

_EXAMPLES_PER_TASK = 64


def escape(text: Column, pattern: str = _TEXT_ESCAPE_PATTERN) -> Column:
    return F.regexp_replace(text, pattern, r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def build_prefix_examples(
    turns: DataFrame, keep_unanswered: bool = False, target_role: str = "assistant"
) -> DataFrame:
    """Expand rows of (`conv_id`, `turn`, `role`, `text`) into one example per assistant turn.

    Returns `conv_id`, `n_turns` (in this example), `text`, the mask as `loss_start` (0-based) and
    `loss_length` in code points, and `is_whole`, true if the example includes the final turn. With
    `keep_unanswered`, a conversation that does not end with a reply also yields one full example
    with an empty mask, so that no turn is lost.

    A null text or role is treated as empty. Turns are ordered by `turn`, nulls last, then by role
    and text. Duplicate rows are kept as separate turns, rows with a null `conv_id` form one
    conversation, and other columns are ignored. The last example contains the entire conversation,
    which must therefore fit in a row. Output size is quadratic in conversation length, so examples
    from long conversations are repartitioned across tasks and flagged `is_spread`. The rest stay
    partitioned by `conv_id` and can be grouped without another shuffle.
    """
    sanitized = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    # Repartition before formatting to avoid shuffling both the raw and the formatted text.
    sanitized = sanitized.repartition("conv_id")
    header = F.concat(
        F.lit(TURN_START), escape(F.col("role"), _ROLE_ESCAPE_PATTERN), F.lit(ROLE_END)
    )
    formatted = sanitized.withColumn(
        "written", F.concat(header, escape(F.col("text")), F.lit(TURN_END))
    )

    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    is_reply = F.col("role") == target_role
    body_length = F.length("written") - F.length(header) - len(TURN_END)
    with_offsets = formatted.select(
        "conv_id",
        "written",
        is_reply.alias("is_reply"),
        F.when(is_reply, body_length).otherwise(0).alias("loss_length"),
        F.row_number().over(turn_window).alias("n_turns"),
        F.sum(F.length("written")).over(cumulative_window).cast("int").alias("stop"),
        F.lead("role").over(turn_window).isNull().alias("is_whole"),
    )

    ends_example = F.col("is_reply") | (F.col("is_whole") & F.lit(keep_unanswered))
    boundary = F.when(
        ends_example, F.struct("n_turns", "stop", "loss_length", "is_whole")
    )
    ordered_turns = F.sort_array(F.collect_list(F.struct("n_turns", "written")))[
        "written"
    ]
    conversations = with_offsets.groupBy("conv_id").agg(
        F.array_join(ordered_turns, "").alias("transcript"),
        F.sort_array(F.collect_list(boundary)).alias("cuts"),
    )
    examples = _distribute_long_conversations(conversations).select(
        "*", F.inline("cuts")
    )
    return examples.select(
        "conv_id",
        "n_turns",
        F.left("transcript", "stop").alias("text"),
        (F.col("stop") - len(TURN_END) - F.col("loss_length")).alias("loss_start"),
        "loss_length",
        "is_whole",
        "is_spread",
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into an array of unescaped (`role`, `text`) structs."""

    def parse_turn(formatted_turn: Column) -> Column:
        parts = F.split(
            F.substr(formatted_turn, F.lit(len(TURN_START) + 1)), ROLE_END, 2
        )
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(F.array_remove(F.split(text, TURN_END), ""), parse_turn)


def extract_loss_text() -> Column:
    """Return the unescaped text covered by the loss mask of a `build_prefix_examples` row."""
    return unescape(
        F.substr(F.col("text"), F.col("loss_start") + 1, F.col("loss_length"))
    )


def _distribute_long_conversations(conversations: DataFrame) -> DataFrame:
    """Chunk and repartition the `cuts` of long conversations; short ones are not shuffled."""
    is_long = F.size("cuts") > _EXAMPLES_PER_TASK
    chunk_starts = F.sequence(F.lit(1), F.size("cuts"), F.lit(_EXAMPLES_PER_TASK))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("cuts", start, _EXAMPLES_PER_TASK)
    )
    long_df = (
        conversations.where(is_long)
        .withColumn("cuts", F.explode(chunks))
        .repartition(shuffle_partitions(conversations.sparkSession), "conv_id", "cuts")
    )
    short_df = conversations.where(~is_long).withColumn("is_spread", F.lit(False))
    return short_df.unionByName(long_df.withColumn("is_spread", F.lit(True)))
