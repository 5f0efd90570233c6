"""Null-filling strategies for observations: within a site, across sites, and within a cluster by site or by hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sunweave.functions.values import transform_columns
from sunweave.operators.gaps import Derivation, FillRule, fill_gaps, identity
from sunweave.schema import CLUSTER, HOUR, POSITION, ROW_ID, SITE, TIME

_UNFILLED_HOUR = "_unfilled_hour"


def fill_within_site(
    rows: DataFrame,
    columns: Sequence[str],
    derive: Derivation = identity,
    order: Sequence[str] = (TIME, ROW_ID),
) -> DataFrame:
    """Backfill, then forward-fill, within each site. Rows without a site are neither filled nor used as donors."""
    rule = FillRule((SITE,), tuple(order), prefer_later=True)
    filled_df = fill_gaps(rows.filter(col(SITE).isNotNull()), columns, rule, derive)
    return filled_df.unionByName(derive(rows.filter(col(SITE).isNull())))


def fill_across_sites(
    rows: DataFrame, columns: Sequence[str], derive: Derivation = identity
) -> DataFrame:
    """Backfill within each site, then forward-fill the remaining nulls across sites.

    Values in rows without a site are untrusted and set to null. These rows sort last and are then filled too.
    """

    def derive_and_nullify(df: DataFrame) -> DataFrame:
        return transform_columns(
            derive(df), columns, f"if({SITE} IS NULL, null, {{0}})"
        )

    rule = FillRule((SITE,), (TIME, ROW_ID), prefer_later=True, across_groups=True)
    return fill_gaps(rows, columns, rule, derive_and_nullify)


def fill_clusters_by_site(
    rows: DataFrame, derive: Derivation = identity, spare: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill, then backfill, all columns except ``spare`` within each cluster, ordered by site and hour.

    Values can propagate across sites in the same cluster. Rows without a cluster are dropped.
    """
    return _fill_clusters(rows, (SITE, _UNFILLED_HOUR, ROW_ID), derive, spare)


def fill_clusters_by_hour(rows: DataFrame, derive: Derivation = identity) -> DataFrame:
    """Forward-fill, then backfill, each cluster in hour order across sites, adding the row number as ``position``."""
    return _fill_clusters(rows, (_UNFILLED_HOUR, ROW_ID), derive, position=POSITION)


def _fill_clusters(
    rows: DataFrame,
    order: tuple[str, ...],
    derive: Derivation,
    spare: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    columns = [
        name
        for name in derive(rows).columns
        if name not in (ROW_ID, SITE, CLUSTER, *spare)
    ]
    # The hour is filled like any other column, so sort by an unfilled copy of it.
    clustered_df = rows.filter(col(CLUSTER).isNotNull()).withColumn(
        _UNFILLED_HOUR, col(HOUR)
    )
    rule = FillRule((CLUSTER,), order, prefer_later=False)
    return fill_gaps(clustered_df, columns, rule, derive, position).drop(_UNFILLED_HOUR)
