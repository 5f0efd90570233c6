"""Test base counts against reference SQL, Jensen-Shannon distances, and rejection of synthetic low-quality text."""

import random
from collections import Counter

import numpy as np
import pytest

from sunweave.llm import queries
from sunweave.llm.quality_rules import QualityRules, apply_quality_rules
from tests.builders import get_physical_plan
from tests.compare import assert_same_rows, run_sql
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def jensen_shannon(counts: Counter, reference: Counter) -> float:
    doc_probs, ref_probs = (
        np.array([hist[key] for key in reference]) / hist.total()
        for hist in (counts, reference)
    )
    return (
        sum(
            p[p > 0] @ np.log2(2 * p[p > 0] / (doc_probs + ref_probs)[p > 0]) / 2
            for p in (doc_probs, ref_probs)
        )
        ** 0.5
    )


def assert_base_counts(result_df, data_dir: str) -> None:
    expected = run_sql(queries.BASE_QUALITY_COUNTS_SQL, data_dir)
    assert_same_rows(result_df.select(*expected.column_names), expected)


def test_base_counts_match_sql_on_edge_case_rows(spark, tmp_path, no_broadcast):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "É#",
        "<|>",
        *"   \n\n\r\x0b\x1c\x85\xa0",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n)), rng.choice(["en", None]))
        for n in range(90)
    ]
    rows += [(100 + n, " ".join(rng.choices("ab", k=n))) for n in range(40)]
    documents_df = make_documents_df(
        spark, [*rows, (200, " ", "wordless"), *make_edge_case_rows()]
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = apply_quality_rules(with_clashing_columns(documents_df)).cache()
    assert_base_counts(result_df, str(tmp_path))
    assert result_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()
    result_df.unpersist()


def test_distances_match_jensen_shannon_per_language(spark):
    rows = [
        (0, "a a b C 7", "x"),
        (1, "a b b b d e", "x"),
        (2, "Q Q Q r s", "y"),
        (3, "r r t", "y"),
    ]
    common_words = {"x": ("a", "b"), "y": ("Q", "r")}

    def build_histograms(texts: list[str], lang: str) -> tuple[Counter, Counter]:
        char_classes = Counter(
            (c.isupper(), c.isdigit(), c == " ") for text in texts for c in text
        )
        return char_classes, Counter(
            word if word in common_words[lang] else None
            for text in texts
            for word in text.split()
        )

    actual = (
        apply_quality_rules(
            make_documents_df(spark, rows), QualityRules(n_common_words=2)
        )
        .orderBy("doc_id")
        .collect()
    )
    for row, (_, text, lang) in zip(actual, rows, strict=True):
        reference = build_histograms(
            [doc_text for _, doc_text, doc_lang in rows if doc_lang == lang], lang
        )
        expected = list(map(jensen_shannon, build_histograms([text], lang), reference))
        assert [row.char_distance, row.word_distance] == pytest.approx(expected)


def test_rejects_low_quality_text_unless_too_short_to_evaluate(spark):
    clean_rows = [(n, generate_text(n, 15 + 5 * n)) for n in range(60)]
    low_quality_texts = [
        generate_text(100, 200).upper(),
        " ".join(map(str, range(200))),
        " ".join(f"{w}q" for w in generate_text(101, 200).split()),
    ]
    documents_df = make_documents_df(
        spark,
        [
            *clean_rows,
            *enumerate(low_quality_texts, start=100),
            (200, generate_text(102, 12).upper()),
        ],
    )
    assert sorted(
        row.doc_id
        for row in apply_quality_rules(documents_df).collect()
        if not row.kept
    ) == [100, 101, 102]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_sql_and_labels_without_python_udfs(spark, data_dir):
    result_df = queries.quality_verdicts(spark, data_dir)
    assert "Python" not in get_physical_plan(result_df)
    assert_base_counts(result_df, data_dir)
    rows = result_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.kept == row.quality for row in rows]) > 0.95
