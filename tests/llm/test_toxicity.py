"""Test CRF marginals against brute-force enumeration, and toxic span detection. The toxic words are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from sunweave.llm import queries
from sunweave.llm.crf import forward_backward
from sunweave.llm.fitting import Logistic
from sunweave.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_span_tagger,
    score_toxicity,
    train_toxicity_model,
)
from sunweave.session import create_small_df
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    normalize_rows,
    with_clashing_columns,
)

TOXIC_WORDS = ("grobnik", "snürfle", "plonkwit")


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{generate_text(n, 40)} {rng.choice(TOXIC_WORDS) if n % 5 == 0 else 'so'} {generate_text(-n, 20)}",
        )
        for n in range(300)
    ]
    near_duplicates = [
        (n, f"{generate_text(1000, 200)} harmless {TOXIC_WORDS[0]} {n}")
        for n in range(300, 360)
    ]
    labels = [
        *((n, int(n % 5 == 0 or n >= 300)) for n in range(360)),
        (0, 0),
        (1, None),
        (None, 1),
        (9000, 0),
    ]
    documents_df = with_clashing_columns(
        make_documents_df(spark, [*rows, *near_duplicates, *make_edge_case_rows()])
    )
    return train_toxicity_model(
        documents_df, with_clashing_columns(make_labels_df(spark, labels))
    )


@pytest.mark.parametrize("length", [1, 2, 3, 6, 9])
def test_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(0, 3, length)
    transitions = np.where(np.arange(length) % 4 == 0, 0, rng.normal(0, 2))
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    tagged_pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
    potentials = np.exp(tag_sequences @ emissions + tagged_pairs @ transitions[1:])
    token_marginals, pair_marginals, log_normalizers = forward_backward(
        emissions, transitions
    )
    assert token_marginals == pytest.approx(
        potentials @ tag_sequences / potentials.sum()
    )
    assert pair_marginals == pytest.approx(potentials @ tagged_pairs / potentials.sum())
    assert log_normalizers.sum() == pytest.approx(np.log(potentials.sum()))


def test_word_tag_depends_on_context(spark):
    rows = [
        (f"{n} you grobnik face", [{"start": 7, "end": 19}], 1.0) for n in range(10, 60)
    ]
    rows += [(f"{generate_text(n, 15)} face", [], 1.0) for n in range(10, 99)]
    snippets_df = create_small_df(
        spark,
        rows,
        "text string, spans array<struct<start: long, end: long>>, weight double",
    )
    span_model = ToxicityModel(fit_span_tagger(snippets_df), Logistic(np.ones(2), 0.0))
    scored_df = score_toxicity(
        make_documents_df(spark, [(0, "odd grobnik face"), (1, "odd face")]), span_model
    ).orderBy("doc_id")
    assert [row.spans for row in scored_df.collect()] == [[(4, 16)], []]


def test_detects_spans_at_end_of_long_text(spark, model):
    texts = [
        "😀 É, said he: “Snürfle”, no?",
        f"{make_edge_case_rows()[3][1]} PLONKWIT",
        f"harmless {generate_text(1000, 200)}",
    ]
    scored_rows = (
        score_toxicity(make_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    span_texts = [
        [text[start:end] for start, end in row.spans]
        for row, text in zip(scored_rows, texts)
    ]
    assert span_texts == [["Snürfle"], ["PLONKWIT"], []]
    assert [row.score >= 0.3 for row in scored_rows] == [True, True, False]


def test_drop_toxic_preserves_edge_case_rows_and_all_columns(spark, model):
    documents_df = with_clashing_columns(
        make_documents_df(
            spark, [*make_edge_case_rows(), (None, "you grobnik"), (9011, "plonkwit!")]
        )
    )
    expected_df = with_clashing_columns(make_documents_df(spark, make_edge_case_rows()))
    assert normalize_rows(drop_toxic(documents_df, model).collect()) == normalize_rows(
        expected_df.collect()
    )


def test_flags_nothing_without_training_data(spark):
    untrained_model = train_toxicity_model(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert score_toxicity(make_documents_df(spark, []), untrained_model).collect() == []
    scored_rows = score_toxicity(
        make_documents_df(spark, [(1, "grobnik"), (2, None)]), untrained_model
    ).collect()
    assert [(row.score < 0.01, row.spans) for row in scored_rows] == [(True, [])] * 2


def test_predicts_held_out_labels_without_leakage(spark, larger_dir, tmp_path):
    labels_df = queries.read_table(spark, larger_dir, "labels")
    scored_pdf = (
        queries.toxicity_scores(spark, larger_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out].join(
        labels_df.toPandas().set_index("doc_id"), how="inner"
    )
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.8
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() < 0.03

    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{larger_dir}/documents.parquet")
    rescored_pdf = (
        queries.toxicity_scores(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    )
    assert rescored_pdf.score.tolist() == pytest.approx(scored_pdf.score.tolist())
