"""Apply a chat template to multimodal conversations whose turns are lists of text, image, audio and document parts.

A turn is rendered as ``<|im_start|>ROLE``, each part on its own line, then ``<|im_end|>`` and a newline. Non-text
parts become placeholders such as ``<|image|>``. All special tokens start with ``<|``, so text is escaped with an
extra backslash between those two characters to prevent special token injection.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    greatest,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    xxhash64,
    zeroifnull,
)

from grantloom.llm.tables import flag_duplicate_candidates
from grantloom.operators.frames import case_when
from grantloom.operators.ordered import running_sum, with_running_aggregates
from grantloom.storage.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LINE_BREAK = "<|newline|>"
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a content part into its ``type``, rendered ``text``, ``uri`` and expanded token count (``tokens``).

    Each ``visit_TYPE`` method handles one part type, so subclasses can override or add types. Attachments with a
    missing or invalid size, or an unknown type, count as one token.
    """

    patch_pixels: int = 28
    audio_tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type, treating a null type as text."""
        kind = coalesce(part["type"], lit("text"))
        methods = [name for name in dir(self) if name.startswith("visit_")]
        cases = (
            (kind == name.removeprefix("visit_"), getattr(self, name)(part))
            for name in methods
        )
        return case_when(cases).otherwise(self.placeholder("attachment", part, lit(1)))

    def visit_text(self, part: Column) -> Column:
        return _make_flat_part("text", escape(part["text"]), lit(None), lit(0))

    def visit_image(self, part: Column) -> Column:
        width_patches, height_patches = (
            greatest(ceil(part[dim] / self.patch_pixels), lit(0))
            for dim in ("width", "height")
        )
        return self.placeholder("image", part, width_patches * height_patches)

    def visit_audio(self, part: Column) -> Column:
        return self.placeholder(
            "audio", part, ceil(part["seconds"] * self.audio_tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self.placeholder(
            "document", part, part["pages"].cast("bigint") * self.tokens_per_page
        )

    def placeholder(self, kind: str, part: Column, token_count: Column) -> Column:
        """Build the placeholder part for an attachment that a model's encoder expands to ``token_count`` tokens."""
        return _make_flat_part(
            kind,
            lit(f"<|{kind}|>"),
            part["uri"],
            greatest(token_count.try_cast("int"), lit(1)),
        )


def make_content_part(kind: str, **fields: Column) -> Column:
    """Build a content part struct of the given type. Omitted ``PART_FIELDS`` are null."""
    values = {"type": lit(kind), **fields}
    typed_fields = (
        values.get(name, lit(None)).cast(sql_type).alias(name)
        for name, sql_type in PART_FIELDS.items()
    )
    return struct(*typed_fields)


def escape(text: Column) -> Column:
    """Escape special tokens in ``text``, treating null as an empty string."""
    return regexp_replace(coalesce(text, lit("")), r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor | None = None,
    loss_role: str = "assistant",
    segment_turns: int = 256,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` into segments of up to ``segment_turns`` turns.

    Segmenting distributes arbitrarily long conversations across tasks; concatenate ``text`` in ``segment_no`` order to
    rebuild one. Each segment also has:

    - ``n_turns``: the number of turns.
    - ``loss_spans``: the ``start`` and ``length`` of each text part from ``loss_role``.
    - ``attachments``: each placeholder's ``number`` within the conversation, ``type``, ``uri``, ``start`` and
      expanded ``tokens``.
    - ``attachment_tokens``: the total token count of the attachments.
    - ``is_short``: whether the conversation has fewer than ``segment_turns`` turns, and therefore only one segment.
      The text of these conversations is shuffled only once.

    Offsets are zero-based code point positions in ``text``.

    Null roles, texts and part lists are treated as empty. Null turn numbers sort last, and ties are broken by role,
    then by content hash. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input gives empty output. Text length is unrestricted, and computing offsets
    for a turn with n parts is O(n log n).
    """
    visitor = visitor or PartVisitor()
    input_turns = turns.select("conv_id", "turn", "role", "parts")
    long_conversations = (
        input_turns.groupBy("conv_id").count().filter(col("count") >= segment_turns)
    )
    flagged_turns = flag_duplicate_candidates(
        input_turns,
        "xxhash64(conv_id)",
        materialize(long_conversations.select(xxhash64("conv_id").alias("id"))),
    )

    short_conv_turns = _format_turns(flagged_turns.filter("NOT is_suspect"), visitor)
    short_conv_segments = _build_segments(
        short_conv_turns.selectExpr("*", "0L AS segment_no", "0L AS attached_before"),
        loss_role,
    )

    numbered_turns = with_running_aggregates(
        _format_turns(flagged_turns.filter("is_suspect"), visitor),
        ["conv_id"],
        ["place"],
        turn_no=running_sum("1L"),
        attached=running_sum("n_attachments"),
    )
    segment_exprs = (
        f"(turn_no - 1) div {segment_turns} AS segment_no",
        "attached - n_attachments AS attached_before",
    )
    long_conv_segments = _build_segments(
        numbered_turns.selectExpr("*", *segment_exprs), loss_role
    )
    is_short = expr(f"segment_no = 0 AND n_turns < {segment_turns}")
    return short_conv_segments.withColumn("is_short", lit(True)).unionByName(
        long_conv_segments.withColumn("is_short", is_short)
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into each turn's unescaped ``role`` and ``text``, preserving placeholders."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        role = replace(
            substr(header, lit(len(TURN_START) + 1)), lit(LINE_BREAK), lit("\n")
        )
        return struct(
            unescape(role).alias("role"),
            unescape(substr(turn, length(header) + 2)).alias("text"),
        )

    return transform(array_remove(split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each loss mask span."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span["start"] + 1, span["length"])),
    )


def _make_flat_part(
    kind: str, text: Column, uri: Column, token_count: Column
) -> Column:
    fields = {
        "type": lit(kind),
        "text": text,
        "uri": uri.cast("string"),
        "tokens": token_count.cast("bigint"),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _format_turns(turns: DataFrame, visitor: PartVisitor) -> DataFrame:
    """Render each turn's ``text`` and compute its part ``spans`` and sort key (``place``)."""
    escaped_role = replace(escape(col("role")), lit("\n"), lit(LINE_BREAK))
    flattened = turns.select(
        "conv_id",
        "turn",
        coalesce("role", lit("")).alias("role"),
        concat(lit(TURN_START), escaped_role, lit("\n")).alias("head"),
        coalesce(transform("parts", lambda part: visitor.visit(part)), array()).alias(
            "parts"
        ),
    )
    # Compute each part's line end offset with a prefix sum that doubles its stride at every step (Hillis-Steele scan).
    end_offsets_sql = """
        aggregate(sequence(0, int(log2(size(parts) + 1))), transform(parts, part -> length(part.text) + 1L),
                  (sums, step) -> transform(sums, (sum, n) -> sum + coalesce(get(sums, n - shiftleft(1, step)), 0)))"""
    spans_sql = """
        transform(parts, (part, n) -> struct(
            part.type AS type, part.uri AS uri, part.tokens AS tokens,
            length(head) + coalesce(get(ends, n - 1), 0) AS start,
            int(ends[n] - coalesce(get(ends, n - 1), 0) - 1) AS length))"""
    text = concat("head", concat_ws("\n", "parts.text"), lit(TURN_END))
    return (
        flattened.withColumn("ends", expr(end_offsets_sql))
        .select(
            "conv_id",
            "turn",
            "role",
            text.alias("text"),
            expr(spans_sql).alias("spans"),
        )
        .selectExpr(
            "conv_id",
            "text",
            "spans",
            "struct(turn IS NULL AS is_unnumbered, turn, role, xxhash64(text, spans) AS tiebreak) AS place",
            "bigint(length(text)) AS n_chars",
            "bigint(size(array_remove(spans.type, 'text'))) AS n_attachments",
        )
    )


def _build_segments(turns: DataFrame, loss_role: str) -> DataFrame:
    """Concatenate each segment's formatted turns. Attachment numbering continues from its minimum ``attached_before``."""
    preceding_window = (
        Window.partitionBy("conv_id", "segment_no")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = turns.withColumn(
        "text_start", zeroifnull(F.sum("n_chars").over(preceding_window))
    )
    segment_spans = transform(
        F.filter(
            "spans",
            lambda span: (span["type"] != "text") | (col("place.role") == loss_role),
        ),
        lambda span: span.withField("start", span["start"] + col("text_start")),
    )
    segments = with_offsets.groupBy("conv_id", "segment_no").agg(
        sort_array(
            collect_list(struct("text_start", "text", segment_spans.alias("spans")))
        ).alias("turns"),
        F.min("attached_before").alias("attached_before"),
    )
    return segments.selectExpr(
        "conv_id",
        "segment_no",
        "bigint(size(turns)) AS n_turns",
        "concat_ws('', turns.text) AS text",
        """transform(filter(flatten(turns.spans), s -> s.type = 'text'),
                     s -> struct(s.start AS start, s.length AS length)) AS loss_spans""",
        """transform(filter(flatten(turns.spans), s -> s.type <> 'text'),
                     (s, n) -> struct(attached_before + n + 1 AS number, s.type AS type, s.uri AS uri,
                                      s.start AS start, s.tokens AS tokens)) AS attachments""",
        "aggregate(flatten(turns.spans), 0L, (sum, s) -> sum + s.tokens) AS attachment_tokens",
    )
