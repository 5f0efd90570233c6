"""Deduplicate runs of lines across a corpus using a suffix array over line ids, keeping the first occurrence.

A line is removed if it belongs to a run of consecutive lines that has at least ``min_chars`` characters (including
newlines) and also starts earlier in the corpus: in a document with a smaller id, or earlier in the same document. This
covers both repeated paragraphs and repeated menus of short lines. A shorter run is also removed if it is
*boilerplate*: it has at least ``MIN_WORDS`` words and occurs in at least ``MIN_TEXTS`` distinct texts. Short lines that
repeat by chance are kept.

Lines are split on ``\\n`` and matched exactly, using a 64-bit hash. Null ids sort last. Rows with the same id but
different texts are separate documents; rows with the same id and text are one document and all receive its result.
Null and empty texts are left unchanged, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    flatten,
    greatest,
    inline,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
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
from sunweave.llm.scans import MAX, add_prefix_totals
from sunweave.llm.suffix_array import build_suffix_array
from sunweave.operators.lookup import Lookup
from sunweave.storage import Workspace

MIN_CHARS = 40
MIN_WORDS = 3
MIN_TEXTS = 30


def deduplicate_lines(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return each row's id, deduplicated ``text``, original ``n_lines``, ``n_removed_lines`` and ``removed_runs``.

    Each run has a zero-based ``first_line`` and ``n_lines``. Runs are maximal repeats: they may overlap but never nest.
    """
    return _add_kept_lines(documents.select(DOC_ID, TEXT), min_chars).select(
        f"{ROW}.{DOC_ID}",
        array_join("kept_lines", "\n").alias(TEXT),
        zeroifnull(array_size("lines")).alias("n_lines"),
        zeroifnull(array_size("lines") - array_size("kept_lines")).alias(
            "n_removed_lines"
        ),
        coalesce("runs", array()).alias("removed_runs"),
    )


def remove_repeated_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return the documents with duplicate lines removed, preserving all columns.

    If ``n_chars`` is present, it is recomputed for modified texts. A document is dropped if removing its duplicate
    lines leaves only whitespace.
    """
    deduplicated = _add_kept_lines(documents, min_chars).withColumn(
        TEXT, array_join("kept_lines", "\n")
    )
    updated_row = col(ROW).withField(TEXT, col(TEXT))
    if "n_chars" in documents.columns:
        updated_row = updated_row.withField(
            "n_chars", length(TEXT).cast(documents.schema["n_chars"].dataType)
        )
    output_rows = when(col("runs").isNull(), array(ROW)).when(
        col(TEXT).rlike(r"\S"), array(updated_row)
    )
    return deduplicated.select(inline(output_rows))


def _add_kept_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    if min_chars < 1:
        raise ValueError("min_chars must be positive")
    with Workspace(documents.sparkSession, "line-dedup") as workspace:
        lines = workspace.store(_find_recurring_lines(documents, min_chars, workspace))
        duplicate_runs = _find_duplicate_runs(
            lines, build_suffix_array(lines, workspace), workspace
        )
        joined = join_document_results(
            documents, _find_maximal_runs(duplicate_runs, lines)
        )
    return joined.withColumn("lines", split(f"{ROW}.{TEXT}", "\n")).withColumn(
        "kept_lines", _lines_outside_runs()
    )


def _find_recurring_lines(
    documents: DataFrame, min_chars: int, workspace: Workspace
) -> DataFrame:
    """Return the suffix array input: segments of consecutive lines that each occur more than once.

    Unique lines are excluded because no repeated run can contain one.

    ``shortest`` and ``longest`` are the lengths of the runs starting at a line that reach ``min_chars`` but would fall
    short without their last or first line, respectively. Every sufficiently long run is covered by such runs within it.
    ``shortest_phrase`` and ``longest_phrase`` are the equivalents for ``MIN_WORDS``.
    """
    n_chars = length("line") + 1
    # Skip counting words in long lines: any run that contains one already meets the character threshold.
    n_words = when(n_chars < min_chars, regexp_count("line", lit(r"\S+"))).otherwise(
        MIN_WORDS
    )
    lines = workspace.store(
        documents.select(document_key(), TEXT)
        .select(DOCUMENT, posexplode(split(TEXT, "\n")).alias("line_no", "line"))
        .select(
            DOCUMENT,
            "line_no",
            xxhash64("line").alias("symbol"),
            n_chars.alias("chars"),
            n_words.alias("words"),
        )
    )
    recurring_symbols = Lookup(
        lines.groupBy("symbol").count().filter("count > 1").select("symbol"), ["symbol"]
    )
    document_window = Window.partitionBy(DOCUMENT).orderBy("line_no")
    segment_window = Window.partitionBy(DOCUMENT, "stretch").orderBy("chars_before")
    full_segment = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chars_left = F.max(col("chars_before") + col("chars")).over(full_segment) - col(
        "chars_before"
    )
    words_left = F.max(col("words_before") + col("words")).over(full_segment) - col(
        "words_before"
    )
    word_window = (
        Window.partitionBy(DOCUMENT, "stretch")
        .orderBy("words_before")
        .rangeBetween(0, MIN_WORDS - 1)
    )
    length_columns = {
        "length": count("*").over(full_segment).cast("int"),
        "remaining": F.max("line_no").over(full_segment) - col("line_no") + 1,
        "shortest": when(
            chars_left >= min_chars,
            count("*").over(segment_window.rangeBetween(0, min_chars - 1)),
        ),
        "shortest_phrase": when(
            words_left >= MIN_WORDS,
            F.max("line_no").over(word_window) - col("line_no") + 1,
        ),
    }

    def max_run_length(min_length_col: str) -> Column:
        return greatest(
            min_length_col,
            coalesce(lead(min_length_col).over(segment_window), "remaining"),
        )

    return (
        recurring_symbols.attach(lines, "left_semi")
        .distinct()
        .repartitionByRange(DOCUMENT)
        .withColumn("stretch", col("line_no") - row_number().over(document_window))
        .withColumn("chars_before", F.sum("chars").over(document_window) - col("chars"))
        .withColumn("words_before", F.sum("words").over(document_window) - col("words"))
        .withColumns(length_columns)
        .withColumns(
            {
                "longest": max_run_length("shortest"),
                "longest_phrase": max_run_length("shortest_phrase"),
            }
        )
        .sortWithinPartitions(DOCUMENT, "line_no")
        .withColumn("position", monotonically_increasing_id())
        .drop("stretch", "chars", "chars_before", "words", "words_before")
    )


def _find_duplicate_runs(
    lines: DataFrame, suffixes: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return ``position`` and ``n_lines`` for all but the earliest suffix in each longest-common-prefix (LCP) interval.

    Suffixes that share their first ``depth`` lines are adjacent in the suffix array, so an interval starts wherever
    ``lcp`` drops below ``depth``. The minimum ``lcp`` inside the interval is the full length of the shared run. A short
    run's interval qualifies only if it spans at least ``MIN_TEXTS`` distinct texts; ``text_hash`` is set only for the
    suffixes of short runs.
    """
    long_runs = lines.filter("shortest IS NOT NULL").select(
        "position", explode(sequence("shortest", "longest")).alias("depth")
    )
    short_runs = (
        lines.filter("shortest_phrase IS NOT NULL")
        .withColumn("depth", explode(sequence("shortest_phrase", "longest_phrase")))
        .filter("shortest IS NULL OR depth < shortest")
        .select("position", "depth", f"{DOCUMENT}.text_hash")
    )
    entries = workspace.store(
        suffixes.join(
            long_runs.unionByName(short_runs, allowMissingColumns=True), "position"
        )
    )
    boundary = when(col("lcp") < col("depth"), col("place"))
    members = workspace.store(
        add_prefix_totals(
            entries,
            MAX,
            {"opened": boundary},
            within=["depth"],
            block="block",
            order=["place"],
        ).select(
            "position",
            "depth",
            "text_hash",
            coalesce(boundary, "opened").alias("opened"),
            when(boundary.isNull(), col("lcp")).alias("inner_lcp"),
        )
    )
    intervals = (
        members.groupBy("depth", "opened")
        .agg(
            F.min("position").alias("earliest"),
            F.min("inner_lcp").alias("n_lines"),
            count_distinct("text_hash").alias("n_texts"),
        )
        .filter(f"n_lines IS NOT NULL AND (n_texts = 0 OR n_texts >= {MIN_TEXTS})")
        .drop("n_texts")
    )
    repeats = Lookup(intervals, ["depth", "opened"]).attach(members, "inner")
    return (
        repeats.filter("position > earliest")
        .groupBy("position")
        .agg(F.max("n_lines").alias("n_lines"))
    )


def _find_maximal_runs(duplicate_runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each document's duplicate ``runs`` in line order, excluding runs contained in another."""
    run_end = col("line_no") + col("n_lines")
    preceding_rows = (
        Window.partitionBy(DOCUMENT)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicate_runs.join(lines.select("position", DOCUMENT, "line_no"), "position")
        .withColumn(
            "reaches_further", run_end > zeroifnull(F.max(run_end).over(preceding_rows))
        )
        .filter("reaches_further")
        .groupBy(DOCUMENT)
        .agg(
            sort_array(
                collect_list(struct(col("line_no").alias("first_line"), "n_lines"))
            ).alias("runs")
        )
    )


def _lines_outside_runs() -> Column:
    starts = array_prepend(
        transform("runs", lambda run: run.first_line + run.n_lines), 0
    )
    ends = array_append(col("runs.first_line"), array_size("lines"))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: F.slice("lines", start + 1, greatest(end - start, lit(0))),
    )
    return when(col("runs").isNull(), col("lines")).otherwise(flatten(gaps))
