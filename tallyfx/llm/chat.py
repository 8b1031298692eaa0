"""Convert conversations into training examples, one per assistant reply.

Each turn is formatted as ``<role>user</role><turn>Hello</turn>`` plus a newline. Within roles and texts, the ``<`` of
these four markers is escaped as ``&lt;``, and any ``&`` that could be mistaken for an escape becomes ``&amp;``. Nothing
else changes, so content cannot terminate or inject a turn and ``unescape_markers`` restores the original exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfx.llm.corpus import sanitize_text
from tallyfx.operators.skew import OrderedBlocks

_OPEN_ROLE = "<role>"
_OPEN_TEXT = "</role><turn>"
_CLOSE = "</turn>\n"
_TURN = f"(?s){_OPEN_ROLE}(.*?){_OPEN_TEXT}(.*?){_CLOSE}"


def build_prefix_target_examples(
    turns: DataFrame,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    turns_per_row: int = 1024,
) -> DataFrame:
    """Build one example per ``target_role`` turn, with all prior turns as context and only that reply as the loss span.

    Output columns: ``conv_id``; ``n_turns``, the example's turn count; ``part``; ``text``; ``loss_start`` and
    ``loss_end``, the reply's code point offsets; and ``is_last``, true if the example covers the whole conversation.
    Turns after the last reply are dropped, unless ``keep_unanswered`` adds an example with an empty loss span.

    An example is a single row (part 0) unless it exceeds ``turns_per_row`` turns, in which case it is split into parts
    and the last part carries the loss span. No row or task therefore has to hold all of a very long conversation,
    although total output size is still quadratic in conversation length.

    Turns are ordered by ``turn`` (nulls last), with ties broken by role and text. Duplicate rows are separate turns.
    Null texts and roles are treated as empty, null ``conv_id`` rows form one conversation and other columns are ignored.
    """
    parts = _parts(turns, target_role, turns_per_row)
    targets = parts.select("*", F.inline("marks")).filter(
        F.col("is_reply") | (F.col("is_last") & keep_unanswered)
    )
    loss_end = F.col("end") - len(_CLOSE)
    final_parts = targets.select(
        "conv_id",
        "n_turns",
        "part",
        F.substring("transcript", 1, F.col("end")).alias("text"),
        F.when(F.col("is_reply"), loss_end - F.col("text_length"))
        .otherwise(loss_end)
        .alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_last",
    )

    # Each join key pairs one part with the targets in one later part. A struct key matches even if conv_id is null.
    join_key = F.struct("conv_id", "part", "later").alias("meeting")
    prefixes = parts.filter("part < last_part").withColumn(
        "later", F.explode(F.expr("sequence(part + 1, last_part)"))
    )
    prefix_refs = targets.filter("part > 0").withColumnRenamed("part", "later")
    prefix_refs = prefix_refs.withColumn(
        "part", F.explode(F.expr("sequence(0, later - 1)"))
    )
    contexts = prefix_refs.select(join_key, "n_turns", "is_last").join(
        prefixes.select(join_key, "transcript"), "meeting"
    )
    empty_loss_span = F.lit(0), F.lit(0)
    return final_parts.union(
        contexts.select(
            "meeting.conv_id",
            "n_turns",
            "meeting.part",
            "transcript",
            *empty_loss_span,
            "is_last",
        )
    )


def escape_markers(text: Column) -> Column:
    """Escape any chat template markers in the text."""
    return F.regexp_replace(
        F.regexp_replace(text, "&(?=amp;|lt;)", "&amp;"),
        "<(?=/?(?:role|turn)>)",
        "&lt;",
    )


def unescape_markers(text: Column) -> Column:
    """Restore text escaped by ``escape_markers``."""
    return F.replace(
        F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse an example's text into an array of (role, text) structs."""
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(_TURN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, text: F.struct(
            unescape_markers(role).alias("role"), unescape_markers(text).alias("text")
        ),
    )


def extract_target_text() -> Column:
    """Return the unescaped text of an example's loss span."""
    return unescape_markers(
        F.substring(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def _parts(turns: DataFrame, target_role: str, turns_per_row: int) -> DataFrame:
    """Format each conversation ``part`` once as a ``transcript``, recording each turn's end offset in ``marks``."""
    order_cols = F.isnull("turn").alias("unplaced"), F.zeroifnull("turn").alias("turn")
    df = turns.select(
        "conv_id",
        *order_cols,
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    blocks = OrderedBlocks(df, ["conv_id"], ["unplaced", "turn", "role", "text"])
    df = blocks.overall(
        blocks.running(blocks.rows, n_turns=(F.sum, F.lit(1))),
        all_turns=(F.sum, F.lit(1)),
    )
    turn_counts = {"part": F.col("n_turns"), "last_part": F.col("all_turns")}
    part_indices = {
        name: F.floor((count - 1) / turns_per_row)
        for name, count in turn_counts.items()
    }
    formatted = F.concat(
        F.lit(_OPEN_ROLE),
        escape_markers(F.col("role")),
        F.lit(_OPEN_TEXT),
        "body",
        F.lit(_CLOSE),
    )
    is_reply = F.col("role") == target_role
    is_last = F.col("n_turns") == F.col("all_turns")
    turn_metadata = F.struct(
        "n_turns",
        "end",
        F.length("body").alias("text_length"),
        is_reply.alias("is_reply"),
        is_last.alias("is_last"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("n_turns", "formatted")))
    return (
        df.withColumns({**part_indices, "body": escape_markers(F.col("text"))})
        .withColumn("formatted", formatted)
        .withColumn(
            "end",
            F.sum(F.length("formatted")).over(
                Window.partitionBy("conv_id", "part").orderBy("n_turns")
            ),
        )
        .groupBy("conv_id", *part_indices)
        .agg(
            F.array_join(sorted_turns.formatted, "").alias("transcript"),
            F.collect_list(turn_metadata).alias("marks"),
        )
    )
