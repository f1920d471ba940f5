"""Format conversations as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged into one block, delimited by a separator::

    <|im_start|>user
    Hello.<|im_sep|>Anyone there?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>

Every special token starts with ``<|``. Input text is escaped by inserting a backslash between those
two characters, in addition to any already there. This prevents special token injection and is
fully reversible.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.operators.ordered import scan, sum_before
from playmart.scratch import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
LINE_BREAK_IN_ROLE = "<|nl|>"

_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_SORT_PREFIX_CHARS = 128


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    max_turns_per_part: int = 2_048,
    max_bytes_per_part: int = 4 << 20,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    Returns ``conv_id``, ``part``, ``n_parts``, the formatted ``text`` and ``loss_spans``: the
    zero-based ``start`` and the ``length``, in code points, of each text from ``trained_role``.
    A part holds at most ``max_turns_per_part`` turns and, excluding its first turn, at most
    ``max_bytes_per_part`` of roles and texts. Longer conversations are split across rows so that
    they do not have to fit in a single task; no turn is dropped or truncated.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    cleaned = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    part_cols = ["conv_id", "part", "n_parts"]
    return (
        _with_parts(cleaned, max_turns_per_part, max_bytes_per_part)
        .groupBy(*part_cols)
        .agg(F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns"))
        .select(
            *part_cols,
            _build_segments(_merged(F.col("turns")), trained_role).alias("pieces"),
        )
        .select(
            *part_cols,
            F.array_join("pieces.text", "").alias("text"),
            _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into the original ``role`` and ``text`` of each turn."""

    def parse_block(block: Column) -> Column:
        header, body = block[0], block[1]
        role = F.replace(
            F.replace(header, F.lit(START)), F.lit(LINE_BREAK_IN_ROLE), F.lit("\n")
        )
        return F.transform(
            F.split(body, re.escape(SEPARATOR)),
            lambda text: F.struct(
                unescape(role).alias("role"), unescape(text).alias("text")
            ),
        )

    blocks = F.array_remove(F.split(formatted, re.escape(END)), "")
    headers_and_bodies = F.transform(blocks, lambda block: F.split(block, "\n", 2))
    return F.flatten(F.transform(headers_and_bodies, parse_block))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Extract, unescape and concatenate the text of all loss spans.

    The text is encoded once as fixed-width UTF-32, so each span can be sliced by byte offset
    without scanning from the start.
    """

    def extract_span(span: Column, utf32: Column) -> Column:
        # Start one character early, because decoding would drop a leading byte-order mark.
        span_bytes = F.substring(utf32, 4 * span["start"] - 3, 4 * span["length"] + 4)
        return unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

    def concat_spans(utf32: Column) -> Column:
        return F.array_join(
            F.transform(loss_spans, lambda span: extract_span(span, utf32)), ""
        )

    return F.transform(F.array(F.encode(formatted, "UTF-32")), concat_spans)[0]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _with_parts(turns: DataFrame, max_turns: int, max_bytes: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Only the turns of oversized conversations are ranked.

    Each part has ``max_turns`` slots. A turn uses between one and all of them, in proportion to its
    share of ``max_bytes``, and is assigned to the part in which it ends, so no part is empty.
    """
    byte_share = (F.octet_length("role") + F.octet_length("text")) / max_bytes
    slots = F.greatest(F.ceil(F.least(byte_share, F.lit(1.0)) * max_turns), F.lit(1))
    conv_key = F.struct("conv_id").alias("conversation")
    part_counts = turns.groupBy(conv_key).agg(
        F.ceil(F.sum(slots) / max_turns).alias("n_parts")
    )
    oversized = materialize(
        part_counts.filter(F.col("n_parts") > 1), "overlong-conversations"
    )
    single_part_cols = {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}
    if oversized.isEmpty():
        return turns.withColumns(single_part_cols)
    joined = lookup_join(turns.select("*", conv_key), oversized, ["conversation"])
    to_split = materialize(
        joined.filter(F.col("n_parts").isNotNull()), "overlong-turns"
    )
    split_by = ["unnumbered", "turn", "beginning"]
    to_split = to_split.withColumn("beginning", _sort_key_prefix())
    ranked = scan(
        to_split, ["conv_id"], _TURN_ORDER, split_by, part=sum_before(slots)
    ).drop("beginning")
    return ranked.withColumn(
        "part", F.ceil((F.col("part") + slots) / max_turns) - 1
    ).unionByName(
        joined.filter(F.col("n_parts").isNull()).withColumns(single_part_cols)
    )


def _sort_key_prefix() -> Column:
    """Build a bounded-size sort key that is non-decreasing in (``role``, ``text``) order."""
    role, text = (F.substring(name, 1, _SORT_PREFIX_CHARS) for name in ("role", "text"))
    return F.array(
        role, F.when(F.length(role) < _SORT_PREFIX_CHARS, text).otherwise("")
    )


def _merged(turns: Column) -> Column:
    """Merge consecutive turns with the same role into blocks of ``role`` and ``texts``."""

    def merge_turn(blocks: Column, turn: Column) -> Column:
        last = F.try_element_at(blocks, F.lit(-1))
        extended = last.withField(
            "texts", F.concat(last["texts"], F.array(turn["text"]))
        )
        new_block = F.struct(
            turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
        )
        return F.when(
            last["role"] == turn["role"],
            F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(extended)),
        ).otherwise(F.concat(blocks, F.array(new_block)))

    empty_blocks = F.array().cast("array<struct<role: string, texts: array<string>>>")
    return F.aggregate(turns, empty_blocks, merge_turn)


def _build_segments(blocks: Column, trained_role: str) -> Column:
    """Flatten blocks into ordered marker and turn segments with ``text`` and a ``trained`` flag."""

    def make_segment(text: Column, trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    def block_to_segments(block: Column) -> Column:
        role = F.replace(escape(block["role"]), F.lit("\n"), F.lit(LINE_BREAK_IN_ROLE))
        header = F.concat(F.lit(START), role, F.lit("\n"))
        turn_segments = F.transform(
            block["texts"],
            lambda text, index: F.array(
                make_segment(F.when(index == 0, header).otherwise(SEPARATOR)),
                make_segment(escape(text), block["role"] == trained_role),
            ),
        )
        return F.concat(F.flatten(turn_segments), F.array(make_segment(F.lit(END))))

    return F.flatten(F.transform(blocks, block_to_segments))


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        span = F.struct(acc["offset"].alias("start"), length.alias("length"))
        spans = F.when(segment["trained"], F.concat(acc["spans"], F.array(span)))
        return F.struct(
            (acc["offset"] + length).alias("offset"),
            spans.otherwise(acc["spans"]).alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial = F.struct(F.lit(0).alias("offset"), empty_spans.alias("spans"))
    return F.aggregate(segments, initial, accumulate_spans, lambda acc: acc["spans"])
