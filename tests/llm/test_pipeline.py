"""Tests that each pipeline stage removes only what it targets. The toxic term and benchmark item are synthetic."""

import pytest

import corpus_pipeline
from sunweave.session import create_small_df
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    normalize_rows,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_text(500, 25)
CLEAN_DOCS = [
    (n, f"{generate_text(n, 70)}\n{generate_text(1000 + n, 70)}") for n in range(60)
]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 30)} grobnik {generate_text(-n, 30)}")
    for n in range(100, 120)
]
SHARED_LINE_DOC = (200, f"{generate_text(200, 70)}\n{generate_text(0, 70)}")
EXACT_DUPLICATE_DOC = (201, CLEAN_DOCS[1][1])
NEAR_DUPLICATE_DOC = (202, CLEAN_DOCS[2][1].replace("\n", " reflowed "))
CONTAMINATED_DOC = (203, f"{generate_text(203, 40)} {BENCHMARK_ITEM}")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id >= 100)) for doc_id, _ in [*CLEAN_DOCS, *TOXIC_DOCS[:-3]]
    ]
    rows = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        SHARED_LINE_DOC,
        EXACT_DUPLICATE_DOC,
        NEAR_DUPLICATE_DOC,
        CONTAMINATED_DOC,
        *make_edge_case_rows(),
    ]
    tables = {
        "documents": with_clashing_columns(make_documents_df(spark, rows)),
        "labels": create_small_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_small_df(
            spark, [(0, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_produces_expected_output(spark, folder, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name: str, stage):
        def wrapper(session, df, data_dir):
            stage_inputs[name] = df
            return stage(session, df, data_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    pieces_df = corpus_pipeline.run(spark, folder)

    assert all(
        df.dtypes == stage_inputs["toxicity"].dtypes for df in stage_inputs.values()
    )
    ids_per_stage = [
        {row.doc_id for row in df.select("doc_id").collect()}
        for df in stage_inputs.values()
    ]
    assert [
        before - after for before, after in zip(ids_per_stage, ids_per_stage[1:])
    ] == [set(dict(TOXIC_DOCS)), {201}, {202}, {203}]
    expected_rows = [
        *CLEAN_DOCS,
        (200, generate_text(200, 70)),
        *set(make_edge_case_rows()),
    ]
    assert normalize_rows(stage_inputs["packing"].collect()) == normalize_rows(
        with_clashing_columns(make_documents_df(spark, expected_rows)).collect()
    )
    assert normalize_rows(
        pieces_df.filter("start = 0").select("doc_id").collect()
    ) == normalize_rows([row[0]] for row in expected_rows)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, make_documents_df(spark, []), folder
        ).collect()
        == []
    )
