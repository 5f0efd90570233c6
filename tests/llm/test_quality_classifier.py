"""Test co-training accuracy on held-out labels and learning from unlabelled documents. Spam and sources are synthetic."""

import numpy as np
import pytest

from sunweave.llm import queries
from sunweave.llm.quality_classifier import CoTrainingConfig, score_quality
from sunweave.session import create_small_df
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    normalize_rows,
    with_clashing_columns,
)


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


def test_predicts_held_out_labels_of_sample_corpus(spark, larger_dir):
    labels_df = queries.read_table(spark, larger_dir, "labels")
    scored_df = score_quality(
        queries.read_documents(spark, larger_dir), labels_df.where("doc_id % 2 = 0")
    )
    held_out_pdf = scored_df.join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    ).toPandas()
    assert (held_out_pdf.kept == held_out_pdf.quality).mean() > 0.95
    for score_col in ("score", "content_score", "metadata_score"):
        assert np.mean((held_out_pdf[score_col] - held_out_pdf.quality) ** 2) < 0.05


def test_content_view_learns_unlabelled_spam_from_metadata_view(spark):
    def generate_word_list(seed: int, transform_word) -> str:
        return "\n".join(map(transform_word, generate_text(seed, 80).split()))

    def uppercase_by_length(word: str) -> str:
        return word.upper() + "!!" if len(word) % 4 == 0 else word

    clean_rows = [(n, generate_text(n, 80), "en", "library") for n in range(300)]
    labelled_spam = [
        (n, generate_word_list(n, lambda word: word.upper() + "!!"), "en", "farm")
        for n in range(300, 500)
    ]
    unlabelled_spam = [
        (n, generate_word_list(n, uppercase_by_length), "en", "farm")
        for n in range(500, 700)
    ]
    documents_df = make_documents_df(
        spark, [*clean_rows, *labelled_spam, *unlabelled_spam]
    )
    labels_df = make_labels_df(spark, [(n, int(n < 300)) for n in range(100, 500)])

    def compute_mean_content_score(n_rounds: int) -> float:
        scored_df = score_quality(
            documents_df, labels_df, training=CoTrainingConfig(exchanges=n_rounds)
        )
        return (
            scored_df.where("doc_id >= 500").groupBy().avg("content_score").first()[0]
        )

    assert compute_mean_content_score(1) < 0.1 < 0.3 < compute_mean_content_score(0)


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        *((n, generate_text(n, 50) if n % 2 else "### " * n) for n in range(1, 41)),
        *make_edge_case_rows(),
    ]
    labels_df = make_labels_df(
        spark,
        [*((n, n % 2) for n in range(1, 41)), (1, 0), (2, None), (None, 1), (9000, 1)],
    )
    documents_df = with_clashing_columns(make_documents_df(spark, rows))
    scored_rows = score_quality(
        documents_df,
        with_clashing_columns(labels_df),
        training=CoTrainingConfig(exchanges=1),
    ).collect()
    assert normalize_rows([row.doc_id] for row in scored_rows) == normalize_rows(
        [row[0]] for row in rows
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    kept_by_doc_id = {row.doc_id: row.kept for row in scored_rows}
    assert [kept_by_doc_id[n] for n in (1, 2, 39, 40, 9000, 9001, 9002)] == [
        True,
        False,
        True,
        False,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_scores_default_to_one_half_without_labels(spark, rows):
    scored_df = score_quality(make_documents_df(spark, rows), make_labels_df(spark, []))
    assert scored_df.collect() == [(doc_id, 0.5, 0.5, 0.5, True) for doc_id, _ in rows]
