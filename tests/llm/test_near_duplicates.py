"""Tests that near-duplicate clusters match an all-pairs comparison, even when candidate groups span many cells."""

import random
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pytest

from sunweave.llm import queries
from sunweave.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    find_hamming_neighbourhoods,
    compute_minhash_sketches,
)
from sunweave.session import create_small_df
from sunweave.storage import Workspace
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    normalize_rows,
    with_clashing_columns,
)


def reference_connected_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    labels = list(range(n_nodes))
    for left, right in combinations(range(n_nodes), 2):
        if labels[left] != labels[right] and has_edge(left, right):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def reference_duplicate_clusters(
    texts: list[str | None], width: int, threshold_percent: int
) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(1, len(tokens) - width + 1))
            if tokens
        }
        for tokens in tokenized
    ]

    def meets_jaccard_threshold(left: int, right: int) -> bool:
        return (
            100 * len(shingle_sets[left] & shingle_sets[right])
            >= threshold_percent * len(shingle_sets[left] | shingle_sets[right])
            > 0
        )

    component_ids = reference_connected_components(
        len(shingle_sets), meets_jaccard_threshold
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in enumerate(component_ids)
    ]


def perturb_text(text: str, n_changes: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_clusters_match_brute_force_when_groups_span_many_cells(spark, no_broadcast):
    rng = random.Random(0)
    base_text = generate_text(0, 120)
    edit_chain = [generate_text(1, 100)]
    for _ in range(25):
        edit_chain.append(perturb_text(edit_chain[-1], 2, rng))
    distinct_words = [f"w{n}" for n in range(22)]
    texts = [
        *(perturb_text(base_text, rng.randint(0, 5), rng) for _ in range(70)),
        *edit_chain,
        *(" ".join(distinct_words[:n_words]) for n_words in (22, 19)),
        *(" ".join(distinct_words[::-1][:n_words]) for n_words in (22, 18)),
        *(f"{generate_text(2, 60)} {generate_text(10 + n, 5 + n)}" for n in range(20)),
        *(
            "One two",
            "one\t\tTWO\n",
            "one",
            "É",
            "é",
            "a a a a",
            "a a a a a a a",
            None,
            None,
            "",
            " ",
        ),
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        make_documents_df(spark, enumerate(texts)),
        SimilarityConfig(3, 85, cell_nodes=8),
    )
    assert result_df.orderBy("doc_id").collect() == reference_duplicate_clusters(
        texts, 3, 85
    )


def test_long_edit_chain_produces_small_candidate_groups(spark):
    texts = [
        " ".join(f"w{n}" for n in range(6 * step, 6 * step + 100))
        for step in range(400)
        if step != 250
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    config = SimilarityConfig(3, 85, cell_nodes=8)
    signatures_df = compute_minhash_sketches(
        docs_df.selectExpr("doc_id AS node", "text"), config
    ).select("node", "signature")
    with Workspace(spark, "test") as workspace:
        group_sizes_df = (
            find_hamming_neighbourhoods(
                workspace.store(signatures_df), config, workspace
            )
            .groupBy("group")
            .count()
        )
        assert max(size for _, size in group_sizes_df.collect()) < 30
    actual = find_near_duplicates(docs_df, config).orderBy("doc_id").collect()
    assert [row.component_id for row in actual] == [0] * 250 + [250] * 149


@pytest.mark.parametrize("percent", [80, 85])
def test_hamming_index_finds_pairs_with_evenly_spread_mismatches(spark, percent):
    config = SimilarityConfig(percent=percent)
    rng = np.random.default_rng(0)
    n_bytes, rows = config.chunk_bytes(), []
    for pair_idx in range(60):
        left = np.zeros((config.n_chunks, 8), np.uint8)
        left[:, :n_bytes] = rng.integers(256, size=(config.n_chunks, n_bytes))
        right = left.copy()
        # Two mismatches in every chunk exceed the Hamming radius by one; even-numbered pairs have one fewer.
        for chunk_idx, chunk in enumerate(right):
            chunk[
                rng.permutation(n_bytes)[: 1 if 2 * chunk_idx == pair_idx else 2]
            ] ^= 0x81
        rows += [
            (2 * pair_idx + side, signature.view("<i8").ravel().tolist())
            for side, signature in enumerate((left, right))
        ]
    with Workspace(spark, "test") as workspace:
        signatures_df = create_small_df(spark, rows, "node long, signature array<long>")
        result_df = find_hamming_neighbourhoods(signatures_df, config, workspace)
        assert sorted(result_df.select("node", "group").collect()) == [
            (n, n - n % 2) for n in range(120) if n % 4 < 2
        ]


def test_hamming_distances_follow_binomial_distribution_assumed_by_radius(spark):
    texts = [
        " ".join(f"{pair_idx}-{n}" for n in range(start, start + 185))
        for pair_idx in range(400)
        for start in (0, 15)
    ]
    sketches_df = compute_minhash_sketches(
        make_documents_df(spark, enumerate(texts)).select("doc_id", "text"),
        SimilarityConfig(1, 85),
    ).orderBy("doc_id")
    signatures = np.array([row.signature for row in sketches_df.collect()]).view(
        np.uint8
    )
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(256 * 0.15, abs=1)
    assert distances.std() == pytest.approx((256 * 0.15 * 0.85) ** 0.5, abs=0.7)


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    long_id, long_text = make_edge_case_rows()[3]
    duplicate_rows = [
        (None, generate_text(1, 200)),
        (7, generate_text(1, 200) + " more"),
        (long_id + 100, long_text[500:]),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [(5, generate_text(1, 200)), *duplicate_rows, *make_edge_case_rows()]
        )
    )
    expected_df = with_clashing_columns(
        make_documents_df(
            spark, [(5, generate_text(1, 200)), *set(make_edge_case_rows())]
        )
    )
    assert normalize_rows(drop_near_duplicates(docs_df).collect()) == normalize_rows(
        expected_df.collect()
    )


def test_handles_empty_input_and_rejects_unsupported_threshold(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="cannot find"):
        SimilarityConfig(percent=5).chunk_bytes()


def test_sample_corpus_clusters_match_brute_force(spark, data_dir):
    texts = [
        row.text
        for row in queries.read_table(spark, data_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    actual = queries.near_duplicate_classes(spark, data_dir).orderBy("doc_id").collect()
    assert actual == reference_duplicate_clusters(texts, 3, 85)
