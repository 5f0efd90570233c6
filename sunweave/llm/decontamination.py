"""Detect benchmark contamination in a corpus, including items whose numbers, names or units have been changed.

Texts are normalised to *templates*: lower-case tokens without punctuation, in which numbers, units and capitalised
words are masked with typed placeholders (*slots*). Sliding windows (n-grams) over the document templates are
hash-joined with those of the benchmark items. A verbatim match always counts. A template-only match counts if at least
half of the window is unmasked and its alignment with the item substitutes the slots consistently: equal values map to
equal replacements, and distinct names map to distinct replacements.

The item windows are broadcast, split into as many batches as their measured size requires. As a result, only matching
corpus windows are shuffled, no matter how often a passage occurs.

Null and empty texts never match. Items and documents with a null id are matched like any other; rows with the same id
and text are treated as one item or document. If the benchmark is empty, no document is contaminated.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from sunweave.llm.corpus import (
    DOC_ID,
    DOCUMENT,
    ROW,
    TEXT,
    document_key,
    join_document_results,
)
from sunweave.operators.lookup import get_broadcast_limit
from sunweave.storage import Workspace

# Matches a word, a number with its separators, a Chinese or Japanese character, or a currency, percent or degree sign.
_TOKEN_PATTERN = r"[\p{L}\p{M}&&[^\x{3040}-\x{9FFF}]]+|[0-9]+(?:[.,][0-9]+){0,8}|[\x{3040}-\x{9FFF}\p{Sc}%°]"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, energy, temperature, money and proportion.
UNITS = """
    mm cm m km ft millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches foot feet yard yards mile miles
    mg g kg lb lbs oz gram grams kilogram kilograms ton tons tonne tonnes pound pounds ounce ounces
    ml l liter liters litre litres gallon gallons pint pints cup cups
    seconds minute minutes hour hours day days week weeks month months year years mph kph
    watt watts kw kwh joule joules calorie calories ° degree degrees celsius fahrenheit kelvin
    $ € £ ¥ dollar dollars cent cents euro euros yen % percent
""".split()

_NUMBER = "<number>"
_NAME = "<name>"
_UNIT = "<unit>"
_PLACEHOLDERS = (_NUMBER, _NAME, _UNIT)
_WINDOWS_PER_CHUNK = 512


@dataclass(frozen=True)
class MatchRules:
    """Settings for matching benchmark items against documents.

    An item has leaked if accepted window matches cover at least ``enough_tokens`` of its tokens, or at least the
    fraction ``enough_share`` of them. An item shorter than ``window`` must match in full. Items with fewer than
    ``min_item_tokens`` tokens are skipped, because their matches are indistinguishable from chance.
    """

    window: int = 8
    enough_tokens: int = 13
    enough_share: float = 0.7
    min_item_tokens: int = 4
    number_words: tuple[str, ...] = tuple(NUMBER_WORDS)
    units: tuple[str, ...] = tuple(UNITS)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the id, a ``contaminated`` flag and the ``leaks`` array for each document row.

    Only the id and text columns are read (``item_id`` and ``text`` for the benchmark). Each leak has ``item_id``,
    ``item_tokens``, ``matched_tokens`` and ``changed_slots``, which is 0 for a verbatim copy.
    """
    return _join_leaks(documents.select(DOC_ID, TEXT), benchmark, rules, "left").select(
        f"{ROW}.{DOC_ID}",
        col("leaks").isNotNull().alias("contaminated"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the rows that contain no leaked benchmark item, preserving all columns."""
    return _join_leaks(documents, benchmark, rules, "left_anti").select(f"{ROW}.*")


def _join_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules, how: str
) -> DataFrame:
    texts = _tokenize_and_mask(documents.select(document_key(), TEXT), rules)
    with Workspace(documents.sparkSession, "decontamination") as workspace:
        batches = _split_for_broadcast(
            workspace.store(_build_item_windows(benchmark, rules)), rules
        )
        matches = reduce(
            DataFrame.unionByName,
            (_match_windows(texts, windows, width) for width, windows in batches),
        )
        return join_document_results(documents, _aggregate_leaks(matches, rules), how)


def _tokenize_and_mask(
    texts: DataFrame, rules: MatchRules, mask_names: bool = True
) -> DataFrame:
    """Replace the text column with lower-case ``tokens`` and a ``template`` that masks each slot with a placeholder."""

    def mask_token(raw_token: Column, token: Column) -> Column:
        is_capitalised = (raw_token != token) & (raw_token != upper(raw_token))
        return (
            when(
                F.ascii(token).between(ord("0"), ord("9"))
                | token.isin(*rules.number_words),
                _NUMBER,
            )
            .when(token.isin(*rules.units), _UNIT)
            .when(lit(mask_names) & is_capitalised, _NAME)
            .otherwise(token)
        )

    return (
        texts.withColumn("written", regexp_extract_all(TEXT, lit(_TOKEN_PATTERN), 0))
        .withColumn("tokens", transform("written", lambda token: lower(token)))
        .withColumn("template", zip_with("written", "tokens", mask_token))
        .drop(TEXT, "written")
    )


def _explode_window_starts(texts: DataFrame, width: Column) -> DataFrame:
    last_start = size("template") - width
    return texts.withColumn(
        "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )


def _build_item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Return the sliding windows of every benchmark item.

    Windows are also generated with names unmasked, so that all-lower-case and all-upper-case copies match.
    """
    items = benchmark.select(
        struct("item_id", xxhash64(TEXT).alias("text_hash")).alias("item"), TEXT
    )
    templates = (
        _tokenize_and_mask(items, rules)
        .unionByName(_tokenize_and_mask(items, rules, mask_names=False))
        .withColumn("item_tokens", size("tokens"))
        .filter(col("item_tokens") >= rules.min_item_tokens)
        .withColumn("width", least("item_tokens", lit(rules.window)))
    )
    windows = _explode_window_starts(templates, col("width")).select(
        "item",
        "item_tokens",
        "width",
        col("start").alias("item_start"),
        F.slice("tokens", col("start") + 1, "width").alias("item_values"),
        F.slice("template", col("start") + 1, "width").alias("kinds"),
    )
    n_slots = size(F.filter("kinds", lambda kind: kind.isin(*_PLACEHOLDERS)))
    return windows.distinct().withColumns(
        {"hash": xxhash64("kinds"), "is_telling": 2 * n_slots <= col("width")}
    )


def _split_for_broadcast(
    windows: DataFrame, rules: MatchRules
) -> list[tuple[int, DataFrame]]:
    """Split the item windows by width, then by hash into batches that fit within the broadcast limit."""
    row_bytes = 128 + 32 * col("width") + 2 * octet_length(concat_ws("", "item_values"))
    bytes_by_width = dict(windows.groupBy("width").agg(F.sum(row_bytes)).collect()) or {
        rules.window: 1
    }
    broadcast_limit = max(get_broadcast_limit(windows.sparkSession), 2**16)
    batches = []
    for width, n_bytes in sorted(bytes_by_width.items()):
        n_batches = math.ceil(n_bytes / broadcast_limit)
        batch_id = pmod(xxhash64("item", "item_start"), lit(n_batches))
        batches += [
            (width, windows.filter((col("width") == width) & (batch_id == i)))
            for i in range(n_batches)
        ]
    return batches


def _chunk_texts(texts: DataFrame, width: int) -> DataFrame:
    """Split texts into overlapping chunks, each with its token ``offset``.

    This avoids carrying an entire long document in every exploded window row.
    """

    def build_chunk(offset: Column) -> Column:
        n_tokens = _WINDOWS_PER_CHUNK + width - 1
        arrays = (
            F.slice(name, offset + 1, n_tokens).alias(name)
            for name in ("tokens", "template")
        )
        return struct(offset.alias("offset"), *arrays)

    offsets = sequence(lit(0), array_size("template"), lit(_WINDOWS_PER_CHUNK))
    return texts.select(DOCUMENT, inline(transform(offsets, build_chunk)))


def _match_windows(texts: DataFrame, item_windows: DataFrame, width: int) -> DataFrame:
    """Return the matching windows, each with its document-to-item offset (``shift``) and slot values (``slots``)."""
    # Equivalent to hashing the window as an array, but avoids allocating an array for every corpus position.
    window_hash = xxhash64(*(get("template", col("start") + i) for i in range(width)))
    slots = F.filter(
        arrays_zip("kinds", "item_values", "values"),
        lambda slot: slot.kinds.isin(*_PLACEHOLDERS),
    )
    return (
        _explode_window_starts(_chunk_texts(texts, width), lit(width))
        .withColumn("hash", window_hash)
        .join(broadcast(item_windows), "hash")
        .withColumn("values", F.slice("tokens", col("start") + 1, width))
        .withColumn("is_verbatim", col("values") == col("item_values"))
        .filter("is_verbatim OR is_telling")
        .select(
            DOCUMENT,
            "item",
            "item_tokens",
            "is_verbatim",
            (col("offset") + col("start") - col("item_start")).alias("shift"),
            sequence("item_start", col("item_start") + width - 1).alias("covered"),
            slots.alias("slots"),
        )
    )


def _aggregate_leaks(matches: DataFrame, rules: MatchRules) -> DataFrame:
    """Check slot consistency for each alignment and aggregate item token coverage into per-document ``leaks``.

    The size of each intermediate array is bounded by the item length.
    """

    def collect_union(arrays: Column | str) -> Column:
        return array_distinct(flatten(collect_set(arrays)))

    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    alignments = matches.groupBy(DOCUMENT, "item", "item_tokens", "shift").agg(
        collect_union("covered").alias("covered"),
        collect_union(when(col("is_verbatim"), col("covered"))).alias("copied"),
        collect_union("slots").alias("slots"),
    )
    name_slots = F.filter("slots", lambda slot: slot.kinds == _NAME)
    consistent = all_distinct(col("slots.item_values")) & all_distinct(
        name_slots["values"]
    )
    n_changed = size(F.filter("slots", lambda slot: slot.item_values != slot["values"]))
    n_matched = col("matched_tokens")
    leak = struct("item.item_id", "item_tokens", "matched_tokens", "changed_slots")
    return (
        alignments.groupBy(DOCUMENT, "item", "item_tokens")
        .agg(
            size(
                collect_union(when(consistent, col("covered")).otherwise(col("copied")))
            ).alias("matched_tokens"),
            F.max(when(consistent, n_changed).otherwise(0)).alias("changed_slots"),
        )
        .filter(
            (n_matched >= rules.enough_tokens)
            | (n_matched >= rules.enough_share * col("item_tokens"))
        )
        .groupBy(DOCUMENT)
        .agg(sort_array(collect_list(leak)).alias("leaks"))
    )
