"""Reject documents whose character or common-word distribution diverges from that of their language.

Each language's reference distributions are computed over all its documents: the relative frequencies of the character
classes, and those of its most frequent words, with all other words pooled into one extra class. Documents are compared
with the reference by Jensen-Shannon distance, which ranges from 0 to 1.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_prepend,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from sunweave.llm.corpus import DOC_ID, TEXT, text_or_empty
from sunweave.operators.lookup import Lookup

# Character classes other than space and a to z. Each character is counted in the first class it matches.
_CHAR_CLASS_PATTERNS = {
    "breaks": r"[\x09-\x0D]",
    "capitals": r"\p{Lu}",
    "other_letters": r"[\p{L}\p{M}]",
    "digits": r"\p{N}",
    "symbols": "[#*$%&|<>]",
    "exclamations": "[!?]",
    "punctuation": r"\p{P}",
}
_CHAR_CLASSES = ("spaces", "a_to_z", *_CHAR_CLASS_PATTERNS, "other")
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_REPETITION_WINDOW_SIZE = 5


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The base rules reject short and repetitive documents; distance thresholds filter the rest.

    Short texts differ from the reference through sampling noise, so a histogram is checked only if the text has at
    least ``min_chars_to_judge`` characters or ``min_words_to_judge`` words, respectively. Its squared threshold is also
    raised by ``chance_allowance`` times the expected divergence of a same-sized sample from the reference.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    n_common_words: int = 24
    max_char_distance: float = 0.3
    max_word_distance: float = 0.3
    min_chars_to_judge: int = 300
    min_words_to_judge: int = 20
    chance_allowance: float = 1.0


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's id, base counts, ``base_failed``, ``kept``, ``char_distance`` and ``word_distance``.

    Words are split on ASCII whitespace. The counts are ``n_words``; ``word_chars``, the code points in those words;
    ``n_symbols``; ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the
    words covered by five-word windows that occur more than once in the text.

    A null text is treated as empty: its counts are 0, its distances are null, and it is rejected. A null language is
    treated as its own language. Duplicate rows each contribute to the reference and each get a result. Only the id,
    text and ``lang`` columns are read.
    """
    texts = documents.select(
        DOC_ID, text_or_empty().alias(TEXT), xxhash64("lang").alias("language")
    )
    references = Lookup(
        _build_reference_distributions(texts, rules.n_common_words), ["language"]
    )
    with_words = _add_word_hashes(_add_char_counts(references.attach(texts)))
    with_counts = _add_word_counts(
        _add_repeated_word_count(with_words), rules.n_common_words
    )
    non_blank_lines = F.filter(
        split(TEXT, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    counts = {
        "n_words": col("n_words"),
        "word_chars": col("n_chars") - col("spaces") - col("breaks"),
        "n_symbols": col("symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("n_repeat_words"),
    }
    metrics = with_counts.withColumn("lines", non_blank_lines).select(
        DOC_ID,
        "n_chars",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        _jensen_shannon_distance("char_counts", "n_chars", "char_shares").alias(
            "char_distance"
        ),
        _jensen_shannon_distance("word_counts", "n_words", "word_shares").alias(
            "word_distance"
        ),
    )

    def exceeds_threshold(
        distance_col: str,
        threshold: float,
        size_col: str,
        min_size: int,
        n_classes: int,
    ) -> Column:
        expected_divergence = try_divide(
            lit((n_classes - 1) / (8 * math.log(2))), col(size_col)
        )
        return (col(size_col) >= min_size) & (
            col(distance_col) ** 2
            > threshold**2 + rules.chance_allowance * expected_divergence
        )

    is_char_outlier = exceeds_threshold(
        "char_distance",
        rules.max_char_distance,
        "n_chars",
        rules.min_chars_to_judge,
        len(_CHAR_CLASSES),
    )
    is_word_outlier = exceeds_threshold(
        "word_distance",
        rules.max_word_distance,
        "n_words",
        rules.min_words_to_judge,
        rules.n_common_words + 1,
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passes_rules = ~base_failed & ~coalesce(
        is_char_outlier | is_word_outlier, lit(False)
    )
    return metrics.select(
        DOC_ID,
        *counts,
        base_failed.alias("base_failed"),
        passes_rules.alias("kept"),
        "char_distance",
        "word_distance",
    )


def _build_reference_distributions(texts: DataFrame, n_common_words: int) -> DataFrame:
    """Return each language's ``char_shares``, hashed ``common_words`` and ``word_shares`` (pooled other words first)."""
    char_shares = (try_divide(F.sum(name), F.sum("n_chars")) for name in _CHAR_CLASSES)
    char_distributions = (
        _add_char_counts(texts)
        .groupBy("language")
        .agg(array(*char_shares).alias("char_shares"))
    )

    occurrences = texts.select("language", explode(_split_words()).alias("spelling"))
    vocabulary = occurrences.groupBy(
        "language", xxhash64("spelling").alias("word")
    ).count()
    totals = vocabulary.groupBy("language").agg(F.sum("count").alias("total"))
    by_frequency = Window.partitionBy("language").orderBy(desc("count"), "word")
    top_words = (
        vocabulary.withColumn("rank", row_number().over(by_frequency))
        .filter(col("rank") <= n_common_words)
        .groupBy("language")
        .agg(
            sort_array(collect_list(struct("rank", "word", "count"))).alias("top"),
            F.sum("count").alias("sum"),
        )
    )
    counts = array_prepend(col("top.count"), col("total") - col("sum"))
    word_distributions = top_words.join(totals, "language").select(
        "language",
        col("top.word").alias("common_words"),
        transform(counts, lambda count: count / col("total")).alias("word_shares"),
    )
    return char_distributions.join(word_distributions, "language", "left")


def _split_words() -> Column:
    return array_remove(
        split(regexp_replace(TEXT, _CHAR_CLASS_PATTERNS["breaks"], " "), " "), ""
    )


def _add_word_hashes(texts: DataFrame) -> DataFrame:
    """Add ``words`` and ``n_words``. Words are stored as 64-bit hashes, which compare several times faster than strings."""
    word_hashes = transform(_split_words(), lambda word: xxhash64(word))
    return texts.withColumn("words", word_hashes).withColumn("n_words", size("words"))


def _add_char_counts(texts: DataFrame) -> DataFrame:
    """Count character classes by stripping each in turn. The two most common go first so later passes scan less text."""
    with_counts = texts.withColumns(
        {"n_chars": length(TEXT), "rest": regexp_replace(TEXT, "[a-z ]+", "")}
    )
    with_counts = with_counts.withColumn(
        "spaces", col("n_chars") - length(replace(TEXT, lit(" ")))
    )
    with_counts = with_counts.withColumn(
        "a_to_z", col("n_chars") - col("spaces") - length("rest")
    )
    for name, pattern in _CHAR_CLASS_PATTERNS.items():
        with_counts = with_counts.withColumn(
            "stripped", regexp_replace("rest", f"{pattern}+", "")
        )
        with_counts = with_counts.withColumns(
            {name: length("rest") - length("stripped"), "rest": col("stripped")}
        )
    return with_counts.withColumn("other", length("rest")).withColumn(
        "char_counts", array(*_CHAR_CLASSES)
    )


def _add_word_counts(texts: DataFrame, n_common_words: int) -> DataFrame:
    """Add ``word_counts``, in the same order as the reference ``word_shares``."""
    # One expression per word is compiled by codegen, whereas a lambda over the common words would be interpreted.
    filtered_arrays = (
        array_remove("words", get("common_words", rank))
        for rank in range(n_common_words)
    )
    common_counts = array(
        *(
            zeroifnull(col("n_words") - array_size(filtered))
            for filtered in filtered_arrays
        )
    )
    n_other_words = aggregate(
        "common_counts", "n_words", lambda remaining, count: remaining - count
    )
    with_counts = texts.withColumn("common_counts", common_counts)
    return with_counts.withColumn(
        "word_counts", array_prepend("common_counts", n_other_words)
    )


def _add_repeated_word_count(texts: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of words covered by repeated windows. Hashes are sorted only if any repeat."""
    start_words = F.slice(
        "words", 1, greatest(col("n_words") - _REPETITION_WINDOW_SIZE + 1, lit(0))
    )
    offsets = range(1, _REPETITION_WINDOW_SIZE)
    window_hashes = transform(
        start_words,
        lambda word, i: xxhash64(
            word, *(get("words", i + offset) for offset in offsets)
        ),
    )
    indexed_windows = transform(
        "windows", lambda window, i: struct(window.alias("hash"), i.alias("at"))
    )
    sorted_windows = when(
        size(array_distinct("windows")) < size("windows"), sort_array(indexed_windows)
    )

    def is_duplicate(window: Column, i: Column) -> Column:
        return (get("in_order", i - 1)["hash"] == window.hash) | (
            get("in_order", i + 1)["hash"] == window.hash
        )

    def count_newly_covered(start: Column, i: Column) -> Column:
        return least(start - get("repeated", i - 1), lit(_REPETITION_WINDOW_SIZE))

    n_covered = aggregate(
        transform("repeated", count_newly_covered), lit(0), lambda acc, x: acc + x
    )
    return (
        texts.withColumn("windows", window_hashes)
        .withColumn("in_order", sorted_windows)
        .withColumn("repeated", sort_array(F.filter("in_order", is_duplicate)["at"]))
        .withColumn("n_repeat_words", coalesce(n_covered, lit(0)))
    )


def _jensen_shannon_distance(
    counts_col: str, total_col: str, reference_col: str
) -> Column:
    """Return the base-2 Jensen-Shannon distance between a histogram and a distribution; null for an empty histogram."""

    def divergence_term(count: Column, expected: Column) -> Column:
        observed = count / col(total_col)
        observed_kl, expected_kl = (
            when(p > 0, p * log2(2 * p / (observed + expected))).otherwise(0.0)
            for p in (observed, expected)
        )
        return (observed_kl + expected_kl) / 2

    divergence = aggregate(
        zip_with(counts_col, reference_col, divergence_term),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    return when(col(total_col) > 0, sqrt(greatest(divergence, lit(0.0))))
