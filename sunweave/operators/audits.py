"""Data quality checks for schema differences, dropped rows, moved sites and the provenance of filled values."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    hypot,
    lit,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from sunweave.functions.centroids import Centroids
from sunweave.functions.values import (
    nan_to_null,
    presence_bitmasks,
    explode_presence_bitmasks,
    bitmask_column_names,
)
from sunweave.operators.blocks import add_row_numbers, sort_key
from sunweave.operators.gaps import FillRule, fill_gaps
from sunweave.operators.lookup import Lookup
from sunweave.operators.sites import assign_clusters, get_located_sites
from sunweave.schema import CLUSTER, COORDINATES, ROW_ID, SITE, TIME, quote_identifier
from sunweave.session import run_concurrently, create_small_df
from sunweave.storage import checkpoint

log = logging.getLogger(__name__)


def compare_columns(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Report each column's status (``common``, ``missing`` from test or ``extra``) and its non-null counts."""

    def count_non_nulls(label: str, df: DataFrame) -> dict[str, int]:
        count_exprs = (f"count({quote_identifier(name)})" for name in df.columns)
        n_rows, *counts = nan_to_null(df).selectExpr("count(*)", *count_exprs).first()
        log.info("%s table: %d rows, %d columns", label, n_rows, len(counts))
        return dict(zip(df.columns, counts))

    spark = train_df.sparkSession
    train_counts, test_counts = run_concurrently(
        spark,
        lambda: count_non_nulls("train", train_df),
        lambda: count_non_nulls("test", test_df),
    )
    names_by_status = {
        "common": sorted(train_counts.keys() & test_counts.keys()),
        "missing": sorted(train_counts.keys() - test_counts.keys()),
        "extra": sorted(test_counts.keys() - train_counts.keys()),
    }
    report = []
    for status, names in names_by_status.items():
        if names and status != "common":
            log.warning("columns %s in the test table: %s", status, ", ".join(names))
        report += [
            (name, status, train_counts.get(name), test_counts.get(name))
            for name in names
        ]
    return create_small_df(
        spark,
        report,
        "column_name string, status string, nonnull_train bigint, nonnull_test bigint",
    )


def observe_row_ids(df: DataFrame, observation: Observation) -> DataFrame:
    """Attach an ``observation`` that collects the row count and a row id checksum without an extra job."""
    return df.observe(observation, *_row_id_signature())


def _row_id_signature() -> list[Column]:
    return [
        count("*").alias("n_rows"),
        zeroifnull(bit_xor(xxhash64(ROW_ID))).alias("digest"),
    ]


def summarise_row_ids(df: DataFrame) -> dict[str, int]:
    """Compute the same metrics as :func:`observe_row_ids` by scanning only the id column."""
    return df.agg(*_row_id_signature()).first().asDict()


def verify_rows_kept(
    before: Mapping[str, int], after: Mapping[str, int], step: str
) -> bool:
    """Compare two summaries and return whether ``step`` preserved the row ids, and thus the file order. Warn if not."""
    if before != after:
        n_dropped = before["n_rows"] - after["n_rows"]
        log.warning(
            "%s lost %d rows, so positions no longer match the input file",
            step,
            n_dropped,
        )
        return False
    log.info("%s kept all rows in file order", step)
    return True


def audit_row_order(df: DataFrame) -> DataFrame:
    """Report each row's ``status`` and its file position before and after rows without a cluster are dropped.

    Predictions submitted by position are misaligned from the first ``lost`` row onwards.
    """
    df = df.select(ROW_ID, CLUSTER)
    has_cluster = f"{CLUSTER} IS NOT NULL"
    n_dropped, any_shifted = df.selectExpr(
        f"count_if(NOT {has_cluster})",
        f"min(if({has_cluster}, null, {ROW_ID})) < max(if({has_cluster}, {ROW_ID}, null))",
    ).first()
    if n_dropped:
        log.warning(
            "the cluster step loses %d rows%s",
            n_dropped,
            " and shifts later ones" if any_shifted else "",
        )
    numbered_df = add_row_numbers(
        df, [ROW_ID], {"position_before": "true", "position_after": has_cluster}
    )
    status_expr = f"CASE WHEN NOT {has_cluster} THEN 'lost' WHEN position_before = position_after THEN 'same' ELSE 'shifted' END"
    return numbered_df.withColumn("status", expr(status_expr))


def find_moved_sites(df: DataFrame, centroids: Centroids) -> DataFrame:
    """Find sites that report more than one location, although only the first determines their cluster.

    ``n_elsewhere`` counts the rows from other locations and ``n_other_cluster`` those closer to another centroid.
    """
    first_locations_df = assign_clusters(get_located_sites(df), centroids).selectExpr(
        SITE, CLUSTER, "coord1 home1", "coord2 home2"
    )
    located_df = Lookup(first_locations_df, [SITE]).attach(
        df.dropna(subset=list(COORDINATES)), "inner"
    )
    distance = hypot(col("coord1") - col("home1"), col("coord2") - col("home2"))
    return (
        located_df.groupBy(SITE, CLUSTER, "home1", "home2", *COORDINATES)
        .count()
        .withColumns(
            {
                "distance": distance,
                "strayed": centroids.nearest()[CLUSTER] != col(CLUSTER),
            }
        )
        .groupBy(SITE, CLUSTER)
        .agg(
            F.sum("count").alias("n_located"),
            expr("sum(if(distance > 0, count, 0)) AS n_elsewhere"),
            expr("sum(if(strayed, count, 0)) AS n_other_cluster"),
            F.max("distance").alias("max_distance"),
        )
        .filter("n_elsewhere > 0")
    )


def audit_fill_provenance(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, per site and column, the measured values and the nulls that the cross-site fill takes from each source.

    The input is neither filled nor sorted. A null counts as backfilled, or as forward-filled if it follows the site's
    last measurement. A site with no measurements is filled from the nearest preceding site that has one.
    """
    df = df.filter(col(SITE).isNotNull()).withColumn(
        "_moment", sort_key([TIME, ROW_ID])
    )
    null_patterns_df = (
        df.select(SITE, "_moment", *presence_bitmasks(columns))
        .groupBy(SITE, *bitmask_column_names(columns))
        .agg(count("*").alias("n"), F.max("_moment").alias("last"))
    )
    column_stats_df = checkpoint(
        explode_presence_bitmasks(null_patterns_df, columns)
        .groupBy(SITE, "column_no")
        .agg(
            F.sum("n").alias("n_rows"),
            expr("sum(if(has_value, n, 0)) AS n_measured"),
            expr("max(if(has_value, last, null)) AS last"),
        )
    )

    last_measured_df = column_stats_df.groupBy(SITE).agg(
        expr("sort_array(collect_list(struct(column_no, last))).last AS _lasts")
    )
    trailing_counts_sql = ", ".join(
        f"count_if(_moment > _lasts[{i}])" for i in range(len(columns))
    )
    donors_df = column_stats_df.withColumn(
        "giver", when(col("n_measured") > 0, col(SITE))
    )
    with_last_measured_df, with_donors_df = run_concurrently(
        df.sparkSession,
        lambda: Lookup(last_measured_df, [SITE]).attach(
            df.select(ROW_ID, SITE, "_moment")
        ),
        lambda: fill_gaps(
            donors_df,
            ["giver"],
            FillRule(("column_no",), (SITE,), prefer_later=False, other_side=False),
        ),
    )
    trailing_nulls_df = (
        with_last_measured_df.groupBy(SITE)
        .agg(expr(f"array({trailing_counts_sql}) AS counts"))
        .select(SITE, posexplode("counts").alias("column_no", "n_from_earlier"))
    )
    return (
        with_donors_df.join(trailing_nulls_df, [SITE, "column_no"])
        .withColumn("column_name", lit(list(columns))[col("column_no")])
        .selectExpr(
            SITE,
            "column_name",
            "n_measured",
            "if(n_measured > 0, n_rows - n_measured - n_from_earlier, 0) AS n_from_later",
            "n_from_earlier",
            "if(n_measured = 0 AND giver IS NOT NULL, n_rows, 0) AS n_borrowed",
            "if(giver IS NULL, n_rows, 0) AS n_unfilled",
            f"if(n_measured = 0, giver, null) AS donor_{SITE}",
        )
    )
