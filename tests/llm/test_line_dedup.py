"""Tests for the suffix array and line deduplication against brute-force implementations."""

import os
import random
from collections.abc import Callable

import pytest

from sunweave.llm.line_dedup import deduplicate_lines, remove_repeated_lines
from sunweave.llm.suffix_array import build_suffix_array
from sunweave.session import create_small_df
from sunweave.storage import Workspace
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    normalize_rows,
    with_clashing_columns,
)


def reference_deleted_lines(
    texts: list[str],
    min_chars: int,
    is_boilerplate: Callable[[str], bool] = lambda run: False,
) -> list[set[int]]:
    """Return each text's line indices in runs that also start earlier and reach `min_chars` or are boilerplate."""
    seen, deleted = set(), []
    for lines in (text.split("\n") for text in texts):
        deleted.append(set())
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = "".join(f"{line}\n" for line in lines[start:end])
                if run in seen and (len(run) >= min_chars or is_boilerplate(run)):
                    deleted[-1].update(range(start, end))
                seen.add(run)
    return deleted


def test_suffix_array_and_lcp_match_brute_force(spark, tiny_blocks):
    rng = random.Random(1)
    sequences = [
        [7] * 15,
        [1, 2] * 6,
        [1, 2] * 6,
        [5],
        *(rng.choices([-3, 1, 2], k=n) for n in range(1, 14)),
    ]
    suffixes = {
        100 * seq_idx + offset: seq[offset:]
        for seq_idx, seq in enumerate(sequences)
        for offset in range(len(seq))
    }
    rows = [
        (position, suffix[0], len(suffix), len(sequences[position // 100]))
        for position, suffix in suffixes.items()
    ]
    with Workspace(spark, "test") as workspace:
        symbols_df = create_small_df(
            spark, rows, "position long, symbol long, remaining int, length int"
        )
        actual = (
            build_suffix_array(symbols_df, workspace)
            .orderBy("place")
            .select("position", "lcp")
            .collect()
        )
    order = sorted(suffixes, key=lambda position: (suffixes[position], position))
    lcp_lengths = [
        len(os.path.commonprefix([suffixes[left], suffixes[right]]))
        for left, right in zip(order, order[1:])
    ]
    assert actual == list(zip(order, [0, *lcp_lengths]))


def test_deleted_lines_match_brute_force(spark, tiny_blocks, no_broadcast):
    rng = random.Random(2)
    line_pool = ["", "a", "bb", "ccc", "dddddd", "é" * 11, "a\r"]

    def generate_line() -> str:
        return rng.choice(line_pool) if rng.random() < 0.85 else f"once {rng.random()}"

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(150)
    ]
    texts += [*texts[:20], "\n".join(["zz"] * 8)]
    result_df = deduplicate_lines(
        make_documents_df(spark, enumerate(texts)).repartition(3), min_chars=12
    ).orderBy("doc_id")
    for row, text, deleted in zip(
        result_df.collect(), texts, reference_deleted_lines(texts, 12), strict=True
    ):
        assert row.text == "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in deleted
        )
        assert {
            run.first_line + offset
            for run in row.removed_runs
            for offset in range(run.n_lines)
        } == deleted
        assert row.n_removed_lines == len(deleted)


def test_removes_short_runs_meeting_word_count_and_document_frequency_thresholds(spark):
    # Synthetic page footers.
    footers = {
        "All rights reserved.": 30,
        "Home\n\nAbout\nContact": 30,
        "Thank you.": 40,
        "See you soon.": 29,
    }
    texts = [
        f"own {footer_idx} {n}\n{footer}"
        for footer_idx, footer in enumerate(footers)
        for n in range(footers[footer])
    ]
    rng = random.Random(3)
    texts += [
        texts[-1],
        *("\n".join(rng.choices(["", "a", "b c", "d e f"], k=7)) for _ in range(200)),
    ]

    def is_boilerplate(run: str) -> bool:
        return (
            len(run.split()) >= 3
            and sum(f"\n{run}" in f"\n{text}\n" for text in set(texts)) >= 30
        )

    actual = (
        deduplicate_lines(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [sum(footer in row.text for row in actual) for footer in footers] == [
        1,
        1,
        40,
        30,
    ]
    for row, text, deleted in zip(
        actual, texts, reference_deleted_lines(texts, 40, is_boilerplate), strict=True
    ):
        assert row.text == "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in deleted
        )


def test_keeps_edge_cases_and_extra_columns_and_drops_emptied_duplicates(spark):
    passage = generate_text(1, 60)
    menu = "Home\nAbout the project\nContact the editors"
    unchanged_rows = [
        (1, f"{passage}\nYes.\n{menu}"),
        (2, f"{generate_text(2, 9)}\nYes."),
        *make_edge_case_rows(),
    ]
    deduped_text_by_row = {
        (3, f"before\n{passage}\nafter"): "before\nafter",
        (None, f"{menu}\nmine"): "mine",
    }
    docs_df = with_clashing_columns(
        make_documents_df(
            spark,
            [
                *deduped_text_by_row,
                *deduped_text_by_row,
                (4, unchanged_rows[0][1]),
                *unchanged_rows,
            ],
        )
    )
    expected_rows = [
        *unchanged_rows,
        *[(doc_id, text) for (doc_id, _), text in deduped_text_by_row.items()] * 2,
    ]
    result_df = remove_repeated_lines(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert normalize_rows(result_df.collect()) == normalize_rows(
        with_clashing_columns(make_documents_df(spark, expected_rows)).collect()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_with_no_lines_to_compare(spark, rows):
    actual = (
        deduplicate_lines(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert actual == [
        (doc_id, text, int(text is not None), 0, []) for doc_id, text in rows
    ]
