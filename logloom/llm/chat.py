r"""Format conversations for training, with a loss mask, and parse them back, using only native DataFrame operations.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][ANS]Hi</s>[ROLE]tool[TEXT]42[/TEXT]

Roles and texts are escaped by inserting a backslash after the first character of each marker and after each
backslash. This prevents a text from closing its turn or injecting another, and unescaping restores it exactly.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    to_variant_object,
    transform,
    when,
)

from logloom.functions.columns import prevent_filter_pushdown, integer_divide
from logloom.llm.layouts import normalize_turns

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_OF_TEXT = "[/TEXT]"
TRAINED_ROLE = "assistant"

_START_MARKERS = [*(start_marker for start_marker, _ in ROLE_MARKERS.values()), TEXT]
_END_MARKERS = [*(end_marker for _, end_marker in ROLE_MARKERS.values()), END_OF_TEXT]
CONTROL_STRINGS = (BOS_TOKEN, ROLE, *_START_MARKERS, *_END_MARKERS)


def escape_control_strings(text: Column) -> Column:
    patterns = [
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    ]
    return regexp_replace(text, rf"(?=[\\<\[])(?:\\|{'|'.join(patterns)})", r"$0\\")


def unescape_control_strings(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")


def format_conversations(
    records: DataFrame, turns_per_part: int | None = None
) -> DataFrame:
    """Return ``conv_id``, ``part``, the formatted ``text`` and ``loss_spans`` for each conversation.

    ``records`` has ``conv_id``, ``turn`` and canonical ``turns``; other columns are ignored. A conversation's records
    are ordered by ``turn``, nulls last, and then by content. Duplicate records are kept, records without turns are
    skipped, and null is treated as a regular ID. The spans give the ``start`` and ``end`` of each assistant text as
    UTF-8 byte offsets.

    Each conversation becomes a single value, so it must fit in one task. With ``turns_per_part``, each range of that
    many turn numbers is grouped into its own row instead, which distributes conversations of any length across tasks.
    """
    part = (
        integer_divide(col("turn"), turns_per_part)
        if turns_per_part
        else lit(0).cast("long")
    )
    conv_window = Window.partitionBy("conv_id", "part")
    role, text = col("said.role"), col("text")
    prefix = concat(lit(ROLE), escape_control_strings(role), lit(TEXT))
    suffix = lit(END_OF_TEXT)
    for name, (start_marker, end_marker) in ROLE_MARKERS.items():
        prefix = when(role == name, start_marker).otherwise(prefix)
        suffix = when(role == name, end_marker).otherwise(suffix)

    segment = concat(prefix, text, suffix)
    segment_end = len(BOS_TOKEN) + F.sum(octet_length(segment)).over(
        conv_window.orderBy("record", "place")
    )
    text_end = col("end") - octet_length(suffix)
    span = struct((text_end - octet_length(text)).alias("start"), text_end.alias("end"))
    segments = sort_array(collect_list(struct("end", segment.alias("segment"))))[
        "segment"
    ]
    return (
        records.select("conv_id", part.alias("part"), "turn", "turns")
        .withColumn(
            "record",
            row_number().over(conv_window.orderBy(asc_nulls_last("turn"), "turns")),
        )
        .select("conv_id", "part", "record", posexplode("turns").alias("place", "said"))
        .withColumn("text", escape_control_strings(col("said.text")))
        .withColumn("end", segment_end)
        .groupBy("conv_id", "part")
        .agg(
            concat(lit(BOS_TOKEN), array_join(segments, "")).alias("text"),
            sort_array(collect_list(when(role == TRAINED_ROLE, span))).alias(
                "loss_spans"
            ),
        )
    )


def format_turn_rows(
    turn_rows: DataFrame, turns_per_part: int | None = None
) -> DataFrame:
    """Apply ``format_conversations`` to a table with one turn per row: ``conv_id``, ``turn``, ``role`` and ``text``."""
    records = normalize_turns(turn_rows, to_variant_object(struct("role", "text")))
    return format_conversations(records, turns_per_part)


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into an array of ``role`` and ``text`` structs."""

    def parse_segment(segment: Column) -> Column:
        role = unescape_control_strings(
            substring(substring_index(segment, TEXT, 1), len(ROLE) + 1, 2**31 - 1)
        )
        for name, (start_marker, _) in ROLE_MARKERS.items():
            role = when(segment.startswith(start_marker), name).otherwise(role)
        text = regexp_replace(
            segment,
            rf"(?s)\A.*?(?:{'|'.join(map(re.escape, _START_MARKERS))})(.*)",
            "$1",
        )
        return struct(role.alias("role"), unescape_control_strings(text).alias("text"))

    segments = split(
        substr(formatted, lit(len(BOS_TOKEN) + 1)),
        "|".join(map(re.escape, _END_MARKERS)),
    )
    return transform(array_remove(segments, ""), parse_segment)


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def concat_spans(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return substring(
                text_bytes,
                (span.start + 1).cast("int"),
                (span.end - span.start).cast("int"),
            ).cast("string")

        return array_join(
            transform(spans, lambda span: unescape_control_strings(extract_span(span))),
            "",
        )

    # The one-element array converts the text to bytes once rather than for every span.
    return transform(array(formatted.cast("binary")), concat_spans)[0]


def compute_round_trip_digests(formatted: DataFrame) -> DataFrame:
    """Compute each conversation's content sizes and SHA-256 digests from its formatted text and loss mask alone."""
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return (
        formatted.withColumn("turns", prevent_filter_pushdown(parse_turns(col("text"))))
        .withColumn(
            "loss",
            prevent_filter_pushdown(extract_loss_text(col("text"), col("loss_spans"))),
        )
        .select(
            "conv_id",
            size("turns").cast("long").alias("n_turns"),
            sha2(array_join(lines, ""), 256).alias("turns_sha256"),
            length("loss").cast("long").alias("loss_chars"),
            sha2("loss", 256).alias("loss_sha256"),
            length("text").cast("long").alias("formatted_chars"),
        )
    )
