"""Convert conversations into training examples: one per assistant reply, with all earlier turns as context."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import floor_div
from footfall.plans.lineage import materialize
from footfall.plans.ordering import RangePartitionedOrder
from footfall.plans.shapes import require_columns
from footfall.plans.spreading import explode_range

TURNS_PER_PART = 128


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as `turn_start`, the role, a newline, the text, `turn_end` and a newline.

    In roles and texts, the first character of either marker or of a `reserved` string is escaped as a numeric
    character reference such as `&#60;`. An `&` followed by `#` is also escaped, which makes escaping reversible.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    # Control strings from other common templates, which a tokenizer may also treat as special tokens.
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def __post_init__(self):
        if not all(
            re.fullmatch(r"[^&#;\d\n][^&#;\n]*", control) for control in self._controls
        ):
            raise ValueError(
                "a control string must not be empty, start with a digit, or hold &, #, ; or a line feed"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, *self.reserved

    @property
    def _escaped(self) -> dict[str, list[str]]:
        """Mapping from each escaped character (`&` first) to the suffixes that trigger its escaping."""
        suffixes_by_char = {"&": ["#"]}
        for control in self._controls:
            suffixes_by_char.setdefault(control[0], []).append(control[1:])
        return suffixes_by_char

    def escape(self, text: Column) -> Column:
        """`text` without any control string."""
        for char, suffixes in self._escaped.items():
            pattern = f"{re.escape(char)}(?={'|'.join(map(re.escape, suffixes))})"
            text = F.regexp_replace(text, pattern, f"&#{ord(char)};")
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`."""
        for char in ["\n", *reversed(self._escaped)]:
            text = F.replace(text, F.lit(f"&#{ord(char)};"), F.lit(char))
        return text

    def header(self, role: Column) -> Column:
        """Return the prefix that precedes a turn's text."""
        return F.concat(
            F.lit(self.turn_start),
            F.replace(self.escape(role), F.lit("\n"), F.lit("&#10;")),
            F.lit("\n"),
        )

    @property
    def footer(self) -> str:
        """The suffix that follows a turn's text."""
        return f"{self.turn_end}\n"

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into an array of the original (role, text) structs."""

        def parse_turn(turn: Column) -> Column:
            role_end = F.instr(turn, "\n")
            role = F.substring(
                turn,
                F.lit(len(self.turn_start) + 1),
                role_end - len(self.turn_start) - 1,
            )
            text = F.substr(turn, role_end + 1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.footer)), ""), parse_turn
        )


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build one example per `target_role` turn in (conv_id, turn, role, text): the conversation through that turn.

    Output columns: `conv_id`; `n_turns`, which identifies the example within its conversation; `is_whole`, true if it
    covers every turn; `part` and `n_parts`; the formatted `text`; and `loss_start` (0-based) and `loss_length`, in code
    points. The loss span covers only the reply's escaped text.

    An example with more than `turns_per_part` turns is split into several rows (parts), with the loss span in the last,
    so no conversation has to fit in a single row or task. Use `assemble_examples` to concatenate the parts.
    Individual turns are never split, so lower `turns_per_part` if turns are very long.

    Turns after the last reply carry no training signal and are dropped, unless `keep_unanswered` is set, which adds a
    final example with a null span. Null roles and texts are treated as empty. Turns are ordered by `turn` (nulls last),
    then by role and text; duplicate rows are separate turns. Rows with a null `conv_id` are dropped, extra columns
    are ignored, and empty input returns no rows.
    """
    require_columns(turns, "conv_id", "turn", "role", "text")
    if turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    turns = turns.filter(F.col("conv_id").isNotNull())
    turn_counts = turns.groupBy("conv_id").agg(
        floor_div(F.count("*") - 1, turns_per_part).alias("part"),
        F.count("*").alias("all_turns"),
    )
    parts = _format_parts(
        _with_turn_positions(turns), template, target_role, turns_per_part
    )
    parts = materialize(parts.join(turn_counts, ["conv_id", "part"], "left"))

    examples = (
        parts.select(
            "conv_id",
            "part",
            (F.col("part") + 1).alias("n_parts"),
            "text",
            "all_turns",
            F.inline("ends"),
        )
        .withColumn("is_whole", F.col("n_turns").eqNullSafe(F.col("all_turns")))
        .filter(F.col("loss_start").isNotNull() | (F.col("is_whole") & keep_unanswered))
    )
    last_parts = examples.withColumn("text", F.left("text", "n_chars"))
    multipart = examples.filter("n_parts > 1").select(
        "conv_id", "n_turns", "is_whole", "n_parts"
    )
    earlier_keys = explode_range(multipart, "part", F.lit(0), F.col("n_parts") - 2)
    earlier_parts = earlier_keys.join(
        parts.filter("all_turns IS NULL"), ["conv_id", "part"]
    )
    return last_parts.unionByName(earlier_parts, allowMissingColumns=True).select(
        "conv_id",
        "n_turns",
        "is_whole",
        "part",
        "n_parts",
        "text",
        "loss_start",
        "loss_length",
    )


def assemble_examples(parts: DataFrame) -> DataFrame:
    """Merge `expand_replies` parts into one (conv_id, n_turns, is_whole, text, loss_start, loss_length) row per example.

    `loss_start` becomes an offset into the full text. Only multi-part examples are shuffled.
    """
    key_columns = ["conv_id", "n_turns", "is_whole"]
    prefix_length = F.sum(
        F.when(F.col("part") < F.col("n_parts") - 1, F.length("text"))
    ).cast("int")
    assembled = (
        parts.filter("n_parts > 1")
        .groupBy(*key_columns)
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("part", "text")))["text"], ""
            ),
            prefix_length + F.max("loss_start"),
            F.max("loss_length"),
        )
    )
    return (
        parts.filter("n_parts = 1")
        .select(*key_columns, "text", "loss_start", "loss_length")
        .union(assembled)
    )


def _with_turn_positions(turns: DataFrame) -> DataFrame:
    """Add each turn's 0-based `position`. Texts are sorted by prefix and hash to keep the sort keys short."""
    text = F.coalesce("text", F.lit(""))
    keyed = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.left(text, F.lit(64)).alias("opening"),
        F.xxhash64(text).alias("digest"),
        text.alias("text"),
    )
    ordered = RangePartitionedOrder(
        keyed, ["conv_id"], ["unnumbered", "turn", "role", "opening", "digest"]
    )
    return ordered.rows.select(
        "conv_id", "role", "text", ordered.total_before(F.lit(1)).alias("position")
    )


def _format_parts(
    turns: DataFrame, template: ChatTemplate, target_role: str, turns_per_part: int
) -> DataFrame:
    """Format each turn once and return (conv_id, part, text, ends), with each turn's end offset within its part."""
    part = floor_div(F.col("position"), turns_per_part)
    escaped = turns.withColumns({"part": part, "text": template.escape(F.col("text"))})
    formatted = escaped.withColumn(
        "turn", F.concat(template.header(F.col("role")), "text", F.lit(template.footer))
    )
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = formatted.withColumn(
        "n_chars", F.sum(F.length("turn")).over(running_window).cast("int")
    )
    loss_length = F.when(F.col("role") == target_role, F.length("text"))
    turn_offsets = F.struct(
        (F.col("position") + 1).alias("n_turns"),
        "n_chars",
        (F.col("n_chars") - len(template.footer) - loss_length).alias("loss_start"),
        loss_length.alias("loss_length"),
    )
    return with_offsets.groupBy("conv_id", "part").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("position", "turn")))["turn"], ""
        ).alias("text"),
        F.collect_list(turn_offsets).alias("ends"),
    )
