"""Tests that copied and re-parameterised benchmark items are flagged and near misses are not. Items are synthetic."""

import pytest

from sunweave.llm import queries
from sunweave.llm.decontamination import drop_contaminated, find_contamination
from sunweave.session import create_small_df
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    normalize_rows,
    with_clashing_columns,
)

QUESTION_TEMPLATE = "{0} walks {2} {4} to the market and {1} walks {3} {4} to the school. How much further does {5} walk than {6}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ana", "Ben", 12, 7, "miles", "Ana", "Ben")
NAME_SWAP_TEMPLATE = "{0} hands the ball to {1} and then {2} hands it back"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, NAME_SWAP_TEMPLATE.format("Ana", "Ben", "Ben")),
    (3, "what colour has a quokka"),
    (4, "2 3 5 7 11 13 17 19 23 29 31 37 41 43"),
    (5, "the of"),
    (6, None),
    (7, ""),
    (None, generate_text(77, 40)),
]
# Maps each passage to its expected leaks as (item_id, changed_slots) pairs.
CASES = {
    ORIGINAL_QUESTION: [(1, 0)],
    ORIGINAL_QUESTION.upper(): [(1, 0)],
    ORIGINAL_QUESTION.lower().replace(" ", " ,\n "): [(1, 0)],
    QUESTION_TEMPLATE.format("Íris", "Kofi", "1,250.5", "nine", "km", "Íris", "Kofi"): [
        (1, 5)
    ],
    ORIGINAL_QUESTION.replace("school", "old village school"): [(1, 0)],
    NAME_SWAP_TEMPLATE.format("Kim", "Lee", "Lee"): [(2, 2)],
    NAME_SWAP_TEMPLATE.format("Kim", "Lee", "Max"): [],
    NAME_SWAP_TEMPLATE.format("Kim", "Kim", "Kim"): [],
    "what colour has a quokka?": [(3, 0)],
    "2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37, 41, 43": [(4, 0)],
    " ".join(map(str, range(100, 130))): [],
    " ".join(ORIGINAL_QUESTION.split()[:9]): [],
    " ".join(generate_text(77, 40).split()[10:25]): [(None, 0)],
    "the of": [],
}


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return with_clashing_columns(
        create_small_df(spark, BENCHMARK_ITEMS, "item_id bigint, text string")
    )


def test_detects_each_leak_type_with_items_broadcast_in_batches(
    spark, benchmark_items, no_broadcast
):
    docs_df = make_documents_df(
        spark,
        [
            (n, f"{generate_text(n, 496 + n)} {passage} {generate_text(-n, 9)}")
            for n, passage in enumerate(CASES)
        ],
    )
    unmatched_items_df = create_small_df(
        spark,
        [(100 + n, generate_text(100 + n, 50)) for n in range(4)],
        "item_id bigint, text string",
    )
    result_df = find_contamination(
        docs_df,
        benchmark_items.unionByName(unmatched_items_df, allowMissingColumns=True),
    ).orderBy("doc_id")
    for row, (passage, expected) in zip(
        result_df.collect(), CASES.items(), strict=True
    ):
        assert [
            (leak.item_id, leak.changed_slots) for leak in row.leaks
        ] == expected, passage
        assert row.contaminated == bool(expected)


def test_drops_contaminated_rows_and_keeps_clean_edge_cases(spark, benchmark_items):
    contaminated_rows = [
        (1, f"{make_edge_case_rows()[3][1]} {ORIGINAL_QUESTION}"),
        (None, ORIGINAL_QUESTION),
        (2, ORIGINAL_QUESTION),
        (2, ORIGINAL_QUESTION),
        (9011, ORIGINAL_QUESTION),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*make_edge_case_rows(), *contaminated_rows])
    )
    expected_df = with_clashing_columns(make_documents_df(spark, make_edge_case_rows()))
    assert normalize_rows(
        drop_contaminated(docs_df, benchmark_items).collect()
    ) == normalize_rows(expected_df.collect())


def test_handles_empty_inputs(spark, benchmark_items):
    assert (
        find_contamination(make_documents_df(spark, []), benchmark_items).collect()
        == []
    )
    assert find_contamination(
        make_documents_df(spark, [(1, ORIGINAL_QUESTION)]), benchmark_items.limit(0)
    ).collect() == [(1, False, [])]


def test_sample_corpus_leaks_match_substring_search(spark, data_dir):
    items, docs = (
        queries.read_table(spark, data_dir, name).collect()
        for name in ("benchmark", "documents")
    )
    expected = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    actual = queries.benchmark_leaks(spark, data_dir).collect()
    assert (
        {(row.doc_id, leak.item_id) for row in actual for leak in row.leaks}
        == expected
        != set()
    )
