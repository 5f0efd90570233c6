"""Tests for the shared helpers against simple reference implementations."""

import random
import re
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, sort_array

from sunweave.llm import components
from sunweave.llm.arrays import coalesce_batches, iter_text_slices
from sunweave.llm.corpus import bounded_sample
from sunweave.llm.fitting import Logistic, sigmoid
from sunweave.llm.hilbert import hilbert_keys
from sunweave.llm.scans import SUM, add_prefix_totals
from sunweave.llm.words import Words
from sunweave.session import create_small_df
from sunweave.storage import Workspace

TEXTS_STRATEGY = st.lists(
    st.none() | st.text(st.sampled_from("aAb \t\n\x0b\x00\x1cé😀., "), max_size=40),
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_words_and_shingles_map_one_to_one_to_hashes(texts, width):
    words = Words.between_spaces(pa.array(["skipped", *texts], pa.string())[1:])
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    assert words.counts.tolist() == list(map(len, tokenized))
    shingles = [
        tuple(tokens[i : i + width])
        for tokens in tokenized
        if tokens
        for i in range(max(1, len(tokens) - width + 1))
    ]
    for values, hashes in (
        (sum(tokenized, []), words.hashes),
        (shingles, words.shingles(width)[0]),
    ):
        assert (
            len(set(zip(values, hashes.tolist(), strict=True)))
            == len(set(values))
            == len(set(hashes.tolist()))
        )


def test_tokenizes_punctuation_separately_with_code_point_offsets():
    texts = ["É “Oh”—no, 😀x", "«¿Sí?»"]
    words = Words.with_punctuation_apart(pa.array(texts))
    text_indices = words.owners()
    spans = zip(
        text_indices,
        words.characters_before(words.starts, text_indices),
        words.characters_before(words.ends, text_indices),
    )
    assert [texts[text_idx][start:end] for text_idx, start, end in spans] == [
        "É",
        "Oh",
        "no",
        ",",
        "😀x",
        "Sí",
        "?",
    ]


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["aaaa", None, "b" * 50, "", "cc", "dd"])
    assert [
        texts[row_slice].to_pylist() for row_slice in iter_text_slices(texts, 8)
    ] == [["aaaa", None, "b" * 50], ["", "cc"], ["dd"]]


def test_coalesces_small_batches_in_order():
    batches = [pa.record_batch({"n": [size] * size}) for size in (1, 2, 5, 1)]
    assert [
        batch["n"].to_pylist() for batch in coalesce_batches(iter(batches), 32)
    ] == [[1, 2, 2], [5] * 5, [1]]


@pytest.mark.parametrize(("n_dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(n_dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_logistic_regression_recovers_true_weights():
    features = np.random.default_rng(0).normal(3, 1, (500, 2))
    fitted = Logistic.fit(features, sigmoid(features @ [2, -1] - 4), penalty=1e-6)
    assert [*fitted.weights, fitted.bias] == pytest.approx([2, -1, -4], abs=0.02)


def test_prefix_sums_accumulate_across_blocks(spark):
    df = spark.range(60).selectExpr("id", "id % 2 AS side", "id div 7 AS block")
    totals_df = add_prefix_totals(
        df, SUM, {"before": col("id")}, within=["side"], block="block", order=["id"]
    )
    actual = [row.before for row in totals_df.orderBy("side", "id").collect()]
    assert actual == [
        *accumulate(range(0, 58, 2), initial=0),
        *accumulate(range(1, 59, 2), initial=0),
    ]


def test_sample_is_bounded_and_independent_of_row_order(spark):
    df = spark.range(5000).selectExpr("least(id, 3000) AS key")
    sample = bounded_sample(df, "key", 50).collect()
    assert (
        len(set(sample)) == 50
        and sample == bounded_sample(df.repartition(3), "key", 50).collect()
    )


@pytest.mark.parametrize(
    ("links_per_task", "salted"), [(60, False), (60, True), (10**6, False)]
)
def test_connected_components_of_chain_star_and_pairs(
    spark, request, monkeypatch, links_per_task, salted
):
    if salted:
        request.getfixturevalue("no_broadcast")
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    chain = random.Random(0).sample(range(100), 100)
    leaves = range(101, 160)
    pairs = [(node, node + 1) for node in range(200, 240, 2)]
    edges = [*zip(chain, chain[1:]), *((100, leaf) for leaf in leaves), *pairs, *pairs]
    with Workspace(spark, "test") as workspace:
        components_df = components.connected_components(
            create_small_df(spark, edges, "left long, right long"), workspace
        )
        actual = (
            components_df.groupBy("component")
            .agg(sort_array(collect_list("node")))
            .collect()
        )
    assert sorted(nodes for _, nodes in actual) == [
        list(range(100)),
        [100, *leaves],
        *map(list, pairs),
    ]
    assert all(component in nodes for component, nodes in actual)
