"""Test that block-wise gap filling and row numbering match row-by-row references and handle skewed groups."""

import random

import pytest
from pyspark.sql.functions import col, count, count_if, floor, spark_partition_id

from sunweave.operators.blocks import (
    BLOCK,
    MOST_ROWS_PER_BLOCK,
    RangeBlocks,
    block_count,
    add_row_numbers,
)
from sunweave.operators.fills import fill_across_sites, fill_within_site
from sunweave.operators.gaps import FillRule, _find_boundary_null_patterns, fill_gaps
from sunweave.operators.ordering import sort_by_file_order, sort_by_site_and_time
from sunweave.session import create_small_df
from sunweave.storage import checkpoint
from tests.builders import (
    hours_after_noon,
    collect_column,
    count_shuffled_rows,
    observations,
    get_physical_plan,
    use_small_blocks,
)
from tests.compare import assert_same_rows

SCHEMA = "row_id bigint, site string, time timestamp_ntz, dense double, rare double, never double, text string"
VALUE_COLUMNS = ("dense", "rare", "never", "text")
FILL_RULES = {
    "earlier in group": FillRule(("site",), ("time", "row_id"), prefer_later=False),
    "later in group": FillRule(("site",), ("time", "row_id"), prefer_later=True),
    "later, then across groups": FillRule(
        ("site",), ("time", "row_id"), prefer_later=True, across_groups=True
    ),
    "earlier, then across groups": FillRule(
        ("site",), ("time", "row_id"), prefer_later=False, across_groups=True
    ),
    "earlier only, ungrouped": FillRule(
        (), ("time", "row_id"), prefer_later=False, other_side=False
    ),
}


def generate_random_rows(seed: int) -> list[dict]:
    rng = random.Random(seed)
    rows = []
    for row_id in rng.sample(range(-(2**62), 2**62, 2**40), 150):
        site = rng.choice(
            ["big"] * 6 + ["", "A", "a", "a ", "silent", "😀", "～", None]
        )
        rows.append(
            {
                "row_id": row_id,
                "site": site,
                "time": rng.choice(
                    [
                        None,
                        hours_after_noon(0),
                        hours_after_noon(0),
                        hours_after_noon(rng.random()),
                    ]
                ),
                "dense": (
                    rng.random()
                    if rng.random() < 0.6 and site not in ("", "silent")
                    else None
                ),
                "rare": rng.random() if rng.random() < 0.03 else None,
                "never": None,
                "text": rng.choice([None, None, None, "", "x"]),
            }
        )
    return rows


def sort_nulls_last(rows: list[dict], columns) -> list[dict]:
    return sorted(
        rows,
        key=lambda row: [
            (1,) if row[name] is None else (0, row[name]) for name in columns
        ],
    )


def reference_fill_gaps(rows: list[dict], rule: FillRule) -> list[dict]:
    sorted_rows = sort_nulls_last(rows, (*rule.group, *rule.order))
    result = []
    for index, row in enumerate(sorted_rows):
        preceding = sorted_rows[index::-1]
        following = sorted_rows[index:]
        preferred, fallback = (
            (following, preceding) if rule.prefer_later else (preceding, following)
        )
        group_key = [row[name] for name in rule.group]
        donors = [
            other
            for other in preferred
            if [other[name] for name in rule.group] == group_key
        ]
        if rule.other_side:
            donors += [
                other
                for other in fallback
                if rule.across_groups
                or [other[name] for name in rule.group] == group_key
            ]
        fill_values = {
            name: next(
                (donor[name] for donor in donors if donor[name] is not None), None
            )
            for name in VALUE_COLUMNS
        }
        result.append({**row, **fill_values})
    return result


def make_df(spark, rows: list[dict]):
    return create_small_df(spark, [list(row.values()) for row in rows], SCHEMA)


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("rule", FILL_RULES.values(), ids=FILL_RULES)
def test_fill_matches_reference(spark, small_blocks, rule, seed):
    rows = generate_random_rows(seed)
    assert_same_rows(
        fill_gaps(make_df(spark, rows), VALUE_COLUMNS, rule),
        make_df(spark, reference_fill_gaps(rows, rule)),
    )


def test_fill_and_positions_match_reference_with_tiny_blocks(spark, monkeypatch):
    use_small_blocks(monkeypatch, 130)
    rows = generate_random_rows(5)
    rule = FILL_RULES["later, then across groups"]
    filled_df = fill_gaps(
        make_df(spark, rows), VALUE_COLUMNS, rule, position="position"
    )
    assert filled_df.select(spark_partition_id()).distinct().count() == 130
    expected = [
        {**row, "position": position}
        for position, row in enumerate(reference_fill_gaps(rows, rule))
    ]
    assert [row.asDict() for row in filled_df.collect()] == expected


def test_window_functions_apply_only_to_columns_with_nulls(spark, small_blocks):
    rows = generate_random_rows(3)
    rule = FILL_RULES["later, then across groups"]
    non_null_cols = {f"complete_{i}": col("row_id") + i for i in range(70)}
    filled_df = fill_gaps(
        make_df(spark, rows),
        [*non_null_cols, *VALUE_COLUMNS],
        rule,
        lambda df: df.withColumns(non_null_cols),
    )
    assert "last(dense" in get_physical_plan(
        filled_df
    ) and "last(complete_" not in get_physical_plan(filled_df)
    assert_same_rows(
        filled_df,
        make_df(spark, reference_fill_gaps(rows, rule)).withColumns(non_null_cols),
    )


def test_fill_shuffles_rows_once_with_broadcast_disabled(
    spark, small_blocks, no_broadcast
):
    rows = generate_random_rows(6)
    rule = FILL_RULES["later, then across groups"]
    filled_df = fill_gaps(
        make_df(spark, rows), VALUE_COLUMNS, rule, position="position"
    )
    expected = [
        {**row, "position": position}
        for position, row in enumerate(reference_fill_gaps(rows, rule))
    ]
    assert [row.asDict() for row in filled_df.collect()] == expected

    large_df = spark.range(20_000).selectExpr(
        "id AS row_id", "id % 3 AS site", "0 AS time", "nullif(id % 5, 0) AS dense"
    )
    assert (
        20_000
        < count_shuffled_rows(fill_gaps(large_df, ["dense"], rule, position="position"))
        < 20_200
    )


def test_derived_columns_are_filled_not_recomputed(spark, small_blocks):
    input_df = observations(
        spark,
        [{"pv_id": "a", "temp_a": 1.0}, {"pv_id": "a", "temp_a": 10.0, "temp_b": 20.0}],
    )
    filled_df = fill_within_site(
        input_df,
        ["temp_b", "total"],
        lambda df: df.selectExpr("*", "temp_a + temp_b AS total"),
    )
    assert collect_column(filled_df, "total") == [30.0, 30.0]


def test_fill_handles_null_site_ids(spark):
    df = observations(
        spark, [{"uv_idx": 9.0}, {}, {"pv_id": "a", "uv_idx": 1.0}, {"pv_id": "b"}]
    )
    assert collect_column(fill_within_site(df, ["uv_idx"]), "uv_idx") == [
        9.0,
        None,
        1.0,
        None,
    ]
    assert collect_column(fill_across_sites(df, ["uv_idx"]), "uv_idx") == [
        1.0,
        1.0,
        1.0,
        1.0,
    ]


def test_empty_input_returns_empty_output(spark):
    empty_df = make_df(spark, [])
    assert (
        fill_gaps(
            empty_df, VALUE_COLUMNS, FILL_RULES["later in group"], position="position"
        ).collect()
        == []
    )
    assert add_row_numbers(empty_df, ["row_id"], "position").collect() == []


def test_row_numbers_restart_per_group_and_count_only_matching_rows(
    spark, small_blocks
):
    rows = generate_random_rows(4)
    predicates = {"any": "true", "measured": "dense IS NOT NULL"}
    numbered_rows = add_row_numbers(
        make_df(spark, rows), ["time", "row_id"], predicates, within=["site"]
    ).collect()
    for row in numbered_rows:
        group = sort_nulls_last(
            [other for other in rows if other["site"] == row.site], ["time", "row_id"]
        )
        measured_ids = [
            other["row_id"] for other in group if other["dense"] is not None
        ]
        assert row.any == [other["row_id"] for other in group].index(row.row_id)
        assert row.measured == (
            measured_ids.index(row.row_id) if row.dense is not None else None
        )
    assert len(numbered_rows) == len(rows)


def test_sort_by_site_and_time_then_restore_file_order(spark):
    df = observations(
        spark,
        [
            {"obs_time": hours_after_noon(0)},
            {"pv_id": "b"},
            {"pv_id": "b", "obs_time": hours_after_noon(1)},
            {"pv_id": "a"},
        ],
    )
    assert [row.row_id for row in sort_by_site_and_time(df).collect()] == [3, 2, 1, 0]
    assert [
        row.row_id for row in sort_by_site_and_time(df.drop("pv_id")).collect()
    ] == [0, 2, 1, 3]
    assert sort_by_file_order(sort_by_site_and_time(df)).collect() == df.collect()


def test_block_size_stays_bounded_with_many_blocks(spark, monkeypatch):
    assert block_count(spark, 10**13) * MOST_ROWS_PER_BLOCK == 10**13
    n_blocks = 40_000
    monkeypatch.setattr("sunweave.operators.blocks.MOST_ROWS_PER_BLOCK", 3)
    monkeypatch.setattr("sunweave.operators.blocks._SAMPLED_KEYS_PER_TASK", 25_000)
    df = spark.range(3 * n_blocks).selectExpr("id AS row_id", "'site' AS pv_id")
    assigned_df = RangeBlocks(df, ["pv_id", "row_id"]).locate(df)
    assert (
        assigned_df.agg(count_if(col(BLOCK) != floor(col("row_id") / 3))).first()[0]
        == 0
    )
    assert len(get_physical_plan(assigned_df)) < 100 * n_blocks


def test_skewed_key_is_spread_across_partitions_in_one_shuffle(spark, small_blocks):
    skewed_df = spark.range(20_000).selectExpr(
        "id AS row_id",
        "'big' AS pv_id",
        "TIMESTAMP_NTZ '2024-06-01 12:00:00.123456' AS obs_time",
        "if(id = 7, 1D, null) AS v",
    )
    filled_df = fill_across_sites(skewed_df.withColumn("w", col("v")), ["v", "w"])
    assert get_physical_plan(filled_df).count(" Exchange ") == 1
    partition_counts = (
        filled_df.groupBy(spark_partition_id()).agg(count("v").alias("n")).collect()
    )
    assert sum(row.n for row in partition_counts) == 20_000
    assert max(row.n for row in partition_counts) < 20_000 / 5


@pytest.mark.parametrize("rule", FILL_RULES.values(), ids=FILL_RULES)
def test_complete_rows_of_wide_table_are_not_shuffled(spark, small_blocks, rule):
    rows = generate_random_rows(7)
    extra_cols = {f"other.{i}": col("row_id") + i for i in range(10)}
    wide_df = checkpoint(make_df(spark, rows).withColumns(extra_cols).repartition(2))
    filled_df = fill_gaps(wide_df, ["dense", "text"], rule)
    original_rare = {row["row_id"]: row["rare"] for row in rows}
    expected = [
        {**row, "rare": original_rare[row["row_id"]]}
        for row in reference_fill_gaps(rows, rule)
    ]
    actual = filled_df.collect()
    assert sorted(actual) == sorted(
        make_df(spark, expected).withColumns(extra_cols).collect()
    )
    complete_rows = wide_df.dropna(subset=["dense", "text"]).collect()
    assert (
        filled_df.columns == wide_df.columns
        and complete_rows
        and actual[: len(complete_rows)] == complete_rows
    )


def test_derived_columns_reduce_rows_per_block(spark, monkeypatch):
    monkeypatch.setattr(
        "sunweave.operators.blocks.MOST_VALUES_PER_BLOCK", 4_000, raising=False
    )
    input_df = spark.range(1000).selectExpr(
        "id AS row_id", "0 AS site", "0 AS time", "nullif(id % 5, 0) AS dense"
    )
    derived_cols = {f"derived_{i}": col("dense") + i for i in range(36)}
    filled_df = fill_gaps(
        input_df,
        ["dense", *derived_cols],
        FILL_RULES["later in group"],
        lambda df: df.withColumns(derived_cols),
    )
    partition_counts = (
        filled_df.groupBy(spark_partition_id())
        .agg(count("derived_0").alias("n"))
        .collect()
    )
    assert [row.n for row in partition_counts] == [100] * 10


def test_boundary_rows_are_found_without_map_side_sort(spark):
    times = (
        hours_after_noon(-(10**6)),
        hours_after_noon(0),
        hours_after_noon(1 / 3.6e9),
        None,
    )
    ids = (-(2**63), -1, 0, 2**63 - 1, None)
    keys = [(time, row_id) for time in times for row_id in ids]
    for key_subset in (keys, keys[8:11], keys[16:19]):
        df = create_small_df(
            spark,
            [
                (row_id, "a", time, 1.0, None, None, None)
                for time, row_id in key_subset[::-1]
            ],
            SCHEMA,
        )
        patterns_df = _find_boundary_null_patterns(
            df, VALUE_COLUMNS, RangeBlocks(df, ("site", "time", "row_id"), n_blocks=1)
        )
        assert "Sort" not in get_physical_plan(patterns_df).rpartition("Exchange")[2]
        ((first, last),) = patterns_df.select("first", "last").collect()
        assert [(boundary.value_1, boundary.value_2) for boundary in (first, last)] == [
            key_subset[0],
            key_subset[-1],
        ]
