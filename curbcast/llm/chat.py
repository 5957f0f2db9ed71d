"""Format conversations as training text with a loss mask, using only Spark expressions.

    <|im_start|>user
    Hello<|im_sep|>Anyone there?<|im_end|>
    <|im_start|>assistant
    Yes<|im_end|>

Consecutive turns with the same role are merged into one message, delimited by ``<|im_sep|>``.
Texts and roles are escaped by inserting a backslash after each ``<`` that precedes ``|`` or a
backslash. This prevents special-token injection and lets the turns be parsed back losslessly.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.llm.expressions import let, running_totals, substrings, text_of
from curbcast.llm.tables import prepare_join_side

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
ROLE_LINE_BREAK = "<|newline|>"

PART_BYTES = 2**24

# Memory overhead per turn, excluding its text.
_TURN_BYTES = 64


def escape(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|")
    )


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", part_bytes: int = PART_BYTES
) -> DataFrame:
    """Build each conversation's ``formatted`` text and ``loss_mask`` from rows of ``conv_id``,
    ``turn``, ``role`` and ``text``. The mask holds the code-point spans of ``trained_role`` turns.

    Each conversation normally yields one row with ``part`` 0. Conversations over ``part_bytes``
    are split into equal ranges of turn numbers, so no task has to collect one in full. The parts
    concatenate to the full text; if a part starts mid-message, ``continues`` holds that role.

    Null texts and roles become empty strings. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows are kept. Rows with a null id form one conversation. Other
    columns are ignored.
    """
    turns_df = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        text_of("role").alias("role"),
        text_of("text").alias("text"),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "role", "text"))
    )
    grouped = _with_part(turns_df, part_bytes).groupBy(
        "conv_id", "part", "continues", "unfinished"
    )
    grouped = grouped.agg(sorted_turns.alias("turns"))

    def build_segments(messages: Column) -> Column:
        def segment_message(message: Column, idx: Column) -> Column:
            add_header = (idx > 0) | F.isnull("continues")
            add_end = (idx < F.size(messages) - 1) | F.isnull("unfinished")
            return _build_message_segments(message, trained_role, add_header, add_end)

        return F.flatten(F.transform(messages, segment_message))

    segments = let(let(F.col("turns"), _merge_consecutive_turns), build_segments)
    text_and_mask = F.inline(F.array(let(segments, _concat_with_loss_mask)))
    return grouped.select("conv_id", "part", text_and_mask, "continues")


def parse_turns(formatted: Column, continues: Column | None = None) -> Column:
    """Parse a formatted conversation, or one part of it, into ``role`` and ``text`` per turn."""
    if continues is not None:
        with_header = F.concat(
            _format_role_header(continues),
            F.substr(formatted, F.lit(len(SEPARATOR) + 1)),
        )
        formatted = F.when(continues.isNull(), formatted).otherwise(with_header)

    def parse_message(lines: Column) -> Column:
        role = unescape(F.replace(lines[0], F.lit(ROLE_LINE_BREAK), F.lit("\n")))
        texts = F.split(F.substring_index(lines[1], END, 1), re.escape(SEPARATOR))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = F.filter(
        F.split(formatted, re.escape(START)), lambda message: message != ""
    )
    return F.flatten(
        F.transform(
            messages, lambda message: let(F.split(message, "\n", 2), parse_message)
        )
    )


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of each loss mask span."""
    return F.transform(
        substrings(formatted, loss_mask["start"], loss_mask["end"]), unescape
    )


def _with_part(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Add ``part``, and the roles of messages split at its ends (``continues``, ``unfinished``)."""
    sizes_df = turns_df.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.ceil(F.sum(F.octet_length("text") + _TURN_BYTES) / part_bytes).alias("parts"),
        F.min("turn").cast("double").alias("first"),
        F.max("turn").cast("double").alias("last"),
    )
    oversized_df = prepare_join_side(sizes_df.filter("parts > 1"))
    part = F.expr(
        "coalesce(floor((turn - first) * parts / (last - first + 1)), parts, 0)"
    )
    join_cond = F.expr("conv_id <=> long_id")
    sort_key = F.struct(F.isnull("turn"), "turn", "role")
    part_roles_df = (
        turns_df.join(oversized_df, join_cond)
        .groupBy(F.col("conv_id").alias("seam_id"), part.alias("seam_part"))
        .agg(
            F.min(sort_key)["role"].alias("opening"),
            F.max(sort_key)["role"].alias("closing"),
        )
    )
    part_window = Window.partitionBy("seam_id").orderBy("seam_part")
    first_role = F.col("opening")
    last_role = F.col("closing")
    boundaries_df = part_roles_df.select(
        "seam_id",
        "seam_part",
        F.when(F.lag(last_role).over(part_window) == first_role, first_role).alias(
            "continues"
        ),
        F.when(F.lead(first_role).over(part_window) == last_role, last_role).alias(
            "unfinished"
        ),
    )
    boundaries_df = prepare_join_side(
        boundaries_df, F.octet_length(F.concat_ws("", "continues", "unfinished"))
    )
    with_part_df = turns_df.join(oversized_df, join_cond, "left").withColumn(
        "part", part
    )
    return with_part_df.join(
        boundaries_df, F.expr("conv_id <=> seam_id AND part = seam_part"), "left"
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into structs of ``role`` and ``texts``."""
    num_turns = F.size(turns)
    boundaries = F.filter(
        F.sequence(F.lit(0), num_turns),
        lambda idx: ~F.get(turns, idx)["role"].eqNullSafe(
            F.get(turns, idx - 1)["role"]
        ),
    )

    def build_message(start: Column, stop: Column) -> Column:
        texts = F.slice(turns, start + 1, stop - start)["text"]
        return F.struct(turns[start]["role"].alias("role"), texts.alias("texts"))

    return let(
        boundaries,
        lambda idxs: F.zip_with(
            F.slice(idxs, 1, F.size(idxs) - 1),
            F.slice(idxs, 2, num_turns),
            build_message,
        ),
    )


def _format_role_header(role: Column) -> Column:
    escaped_role = F.replace(escape(role), F.lit("\n"), F.lit(ROLE_LINE_BREAK))
    return F.concat(F.lit(START), escaped_role, F.lit("\n"))


def _build_message_segments(
    message: Column, trained_role: str, add_header: Column, add_end: Column
) -> Column:
    """Build a message's text segments, flagging those in the loss mask as ``trained``."""

    def make_segment(text: Column | str, trained: Column | bool = False) -> Column:
        return F.struct(F.lit(text).alias("text"), F.lit(trained).alias("trained"))

    turn_segments = F.transform(
        message["texts"],
        lambda text, idx: F.array(
            make_segment(
                F.when(
                    (idx == 0) & add_header, _format_role_header(message["role"])
                ).otherwise(SEPARATOR)
            ),
            make_segment(escape(text), message["role"] == trained_role),
        ),
    )
    return F.concat(
        F.flatten(turn_segments),
        F.array(make_segment(F.when(add_end, END).otherwise(""))),
    )


def _concat_with_loss_mask(pieces: Column) -> Column:
    def build_mask(offsets: Column) -> Column:
        trained_indices = F.filter(
            F.sequence(F.lit(0), F.size(pieces) - 1), lambda i: pieces[i]["trained"]
        )
        return F.transform(
            trained_indices,
            lambda i: F.struct(offsets[i].alias("start"), offsets[i + 1].alias("end")),
        )

    lengths = F.transform(pieces, lambda piece: F.length(piece["text"]))
    return F.struct(
        F.array_join(pieces["text"], "").alias("formatted"),
        let(running_totals(lengths), build_mask).alias("loss_mask"),
    )
