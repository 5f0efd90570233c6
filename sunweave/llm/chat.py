"""Deduplicate logged conversations and render them with a chat template for training.

Chat services often log a full snapshot of a conversation after every exchange. Training on all snapshots would repeat
the early turns many times, so only maximal conversations, those that are not a prefix of another, are rendered.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turn numbers
are only used for ordering. Null turn numbers sort last, ties are broken by role and content, and duplicate rows count
once. A null role becomes ``unknown``, a null text becomes empty, and rows with a null ``conv_id`` are dropped.
Conversations are hashed in blocks and rendered in parts, so no conversation has to fit in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    get,
    length,
    lit,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from sunweave.llm.corpus import TEXT, text_or_empty
from sunweave.llm.scans import (
    SUM,
    XOR,
    ScanAggregate,
    add_prefix_totals,
    add_sort_positions,
)
from sunweave.operators.lookup import Lookup
from sunweave.storage import Workspace

TURNS_PER_PART = 1024

_HASH_COLUMNS = ("low", "high")
# Unique key and sort order of a turn. The two hash columns form a 128-bit digest of its role and text.
_TURN_COLUMNS = ("conv_id", "turn", "role", *_HASH_COLUMNS)


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``opening``, role, newline, text, ``closing``, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defuse(self, value: Column) -> Column:
        """Escape template markers in a value by inserting a space, so that its content cannot inject a turn."""
        for marker in (self.opening, self.closing):
            value = replace(value, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return value


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations, keeping the smallest id among duplicates. Empty input gives empty output.

    Returns one row per ``conv_id`` and ``part`` of up to ``turns_per_part`` turns; most conversations only have part 0.
    Each row has ``n_turns``, ``text``, ``n_copies`` (the number of identical conversations) and ``trained_spans``: the
    code point ranges ``[start, end)`` of the trained role's texts, including their closing markers.
    """
    cleaned_df = turns_df.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        struct(col("turn").isNull().alias("unnumbered"), "turn").alias("turn"),
        coalesce(col("role").cast("string"), lit("unknown")).alias("role"),
        text_or_empty().alias(TEXT),
    )
    hashed_df = cleaned_df.withColumns(
        {name: xxhash64(lit(name), "role", TEXT) for name in _HASH_COLUMNS}
    )
    with Workspace(turns_df.sparkSession, "chat") as workspace:
        positioned_df = workspace.store(
            add_sort_positions(
                hashed_df.select(*_TURN_COLUMNS).distinct(), *_TURN_COLUMNS
            )
        )
        numbered_df = workspace.store(
            _add_turn_prefix_totals(positioned_df, SUM, {"n_turns": lit(1)})
        )
        maximal_lookup = Lookup(_find_maximal_conversations(numbered_df), ["conv_id"])
        parts_df = numbered_df.select(
            *_TURN_COLUMNS, F.expr(f"n_turns div {turns_per_part}").alias("part")
        )
        part_lookup = Lookup(parts_df.filter("part > 0"), _TURN_COLUMNS)
    grouped_df = (
        part_lookup.attach(hashed_df)
        .groupBy("conv_id", zeroifnull("part").alias("part"))
        .agg(
            sort_array(collect_set(struct("turn", "role", *_HASH_COLUMNS, TEXT))).alias(
                "turns"
            )
        )
    )
    return _render_parts(
        maximal_lookup.attach(grouped_df, "inner", keys_repeat=False), template
    )


def _add_turn_prefix_totals(
    turns_df: DataFrame, aggregate: ScanAggregate, values: dict[str, Column]
) -> DataFrame:
    return add_prefix_totals(
        turns_df, aggregate, values, within=["conv_id"], block="block", order=["place"]
    )


def _find_maximal_conversations(numbered_df: DataFrame) -> DataFrame:
    """Return the conversations whose 128-bit hash does not match a proper prefix of any conversation.

    The rolling hash of a sequence of turns is the XOR of each turn's digest hashed with its position.
    """
    hashes = {
        f"hash_{hash_col}": xxhash64("n_turns", hash_col) for hash_col in _HASH_COLUMNS
    }
    key_cols = ["n_turns", *hashes]
    prefixes_df = (
        _add_turn_prefix_totals(numbered_df, XOR, hashes)
        .filter("n_turns > 0")
        .select(*key_cols)
        .distinct()
    )
    return (
        numbered_df.groupBy("conv_id")
        .agg(
            count("*").alias("n_turns"),
            *(bit_xor(expr).alias(name) for name, expr in hashes.items()),
        )
        .groupBy(*key_cols)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
        .join(prefixes_df, key_cols, "left_anti")
        .select("conv_id", "n_copies")
    )


def _render_parts(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        header = concat(lit(template.opening), template.defuse(turn.role), lit("\n"))
        return array(
            header,
            concat(template.defuse(turn[TEXT]), lit(template.closing)),
            lit("\n"),
        )

    def get_trained_span(turn: Column, index: Column) -> Column:
        start = F.aggregate(
            F.slice("lengths", 1, 3 * index + 1),
            lit(0).cast("long"),
            lambda acc, x: acc + x,
        )
        span = struct(
            start.alias("start"), (start + get("lengths", 3 * index + 1)).alias("end")
        )
        return when(turn.role == template.trained_role, span)

    return (
        parts_df.withColumn("pieces", flatten(transform("turns", render_turn)))
        .withColumn("lengths", transform("pieces", lambda piece: length(piece)))
        .select(
            "conv_id",
            "part",
            size("turns").alias("n_turns"),
            array_join("pieces", "").alias(TEXT),
            "n_copies",
            array_compact(transform("turns", get_trained_span)).alias("trained_spans"),
        )
    )
