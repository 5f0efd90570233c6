"""Test that shards are balanced, positions are contiguous, and rebalancing moves minimal data."""

import zlib
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError

from sunweave.llm import queries
from sunweave.llm.sharding import (
    SlotMap,
    build_manifest,
    assign_shards,
    rebalance,
    write_shards,
)
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    normalize_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a skewed corpus where a third of the rows share one text and some others are duplicate pairs."""
    rows = [
        (
            n,
            (
                generate_text(0, 40)
                if n % 3 == 0
                else generate_text(n // 2 + 1, 10 + n // 2 % 60)
            ),
        )
        for n in range(3000)
    ]
    return make_documents_df(spark, rows)


def assert_contiguous_positions(rows, position_col: str = "position") -> None:
    shard_counts = Counter(row.shard for row in rows)
    expected = [
        (shard, position)
        for shard in sorted(shard_counts)
        for position in range(shard_counts[shard])
    ]
    assert sorted((row.shard, row[position_col]) for row in rows) == expected


def compute_skew_ratio(rows) -> float:
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    return max(shard_sizes.values()) / min(shard_sizes.values())


def test_duplicates_are_colocated_unless_they_cause_skew(corpus):
    manifest_df = build_manifest(corpus)
    rows = assign_shards(manifest_df, rebalance(manifest_df, 8)).collect()
    assert_contiguous_positions(rows)
    assert compute_skew_ratio(rows) < 1.02
    shards_per_text = Counter(
        text_hash for text_hash, _ in {(row.text_hash, row.shard) for row in rows}
    )
    assert [n_shards for _, n_shards in shards_per_text.most_common(2)] == [8, 1]


def test_changing_shard_count_moves_only_required_slots(corpus):
    manifest_df = build_manifest(corpus)
    base_map = rebalance(manifest_df, 8)
    assert rebalance(manifest_df.repartition(5), 8, base_map).shards == base_map.shards
    scaled_up_map = rebalance(manifest_df, 9, base_map)
    scaled_down_map = rebalance(manifest_df, 7, base_map)
    scaled_up_rows = assign_shards(manifest_df, scaled_up_map).collect()
    moved_rows = [
        row for row in scaled_up_rows if base_map.shards[row.virtual_slot] != row.shard
    ]
    assert compute_skew_ratio(scaled_up_rows) < 1.02 and {
        row.shard for row in moved_rows
    } == {8}
    assert {
        old for old, new in zip(base_map.shards, scaled_down_map.shards) if old != new
    } == {7}


def test_slot_map_versions_are_retained_and_immutable(spark, corpus, tmp_path):
    map_v1 = rebalance(build_manifest(corpus), 4)
    map_v2 = rebalance(build_manifest(corpus), 5, map_v1)
    with pytest.raises(FileNotFoundError):
        SlotMap.load(spark, str(tmp_path))
    for slot_map in (map_v1, map_v2):
        slot_map.save(spark, str(tmp_path))
    assert (
        SlotMap.load(spark, str(tmp_path), 1),
        SlotMap.load(spark, str(tmp_path)),
    ) == (map_v1, map_v2)
    with pytest.raises(Py4JJavaError, match="exists"):
        map_v2.save(spark, str(tmp_path))

    write_shards(corpus, map_v2, str(tmp_path / "moved"), moved_since=map_v1)
    assert spark.read.parquet(str(tmp_path / "moved")).select(
        "shard"
    ).distinct().collect() == [(4,)]


def test_edge_case_rows_are_assigned_and_round_trip_through_parquet(spark, tmp_path):
    documents_df = with_clashing_columns(
        make_documents_df(spark, make_edge_case_rows())
    )
    slot_map = rebalance(build_manifest(documents_df), 3)
    assigned_rows = assign_shards(build_manifest(documents_df), slot_map).collect()
    assert_contiguous_positions(assigned_rows)
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    ]
    assert normalize_rows(row[:3] for row in assigned_rows) == normalize_rows(
        (i, len(raw) + 1, zlib.crc32(raw)) for i, raw in encoded_docs
    )

    write_shards(documents_df, slot_map, str(tmp_path / "shards"))
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "order").collect()
    )
    assert normalize_rows(row.row for row in written_rows) == normalize_rows(
        documents_df.collect()
    )
    sorted_rows = sorted(assigned_rows, key=lambda row: (row.shard, row.position))
    assert [(row.shard, row.row.doc_id) for row in written_rows] == [
        (row.shard, row.doc_id) for row in sorted_rows
    ]


def test_empty_input_distributes_slots_evenly(spark):
    manifest_df = build_manifest(make_documents_df(spark, []))
    slot_map = rebalance(manifest_df, 16)
    assert (
        set(Counter(slot_map.shards).values()) == {256}
        and assign_shards(manifest_df, slot_map).collect() == []
    )


def test_sample_corpus_is_balanced_across_sixteen_shards(spark, data_dir):
    rows = queries.balanced_shards(spark, data_dir).collect()
    assert_contiguous_positions(rows, "slot")
    assert {row.shard for row in rows} == set(range(16)) and compute_skew_ratio(
        rows
    ) < 1.05
