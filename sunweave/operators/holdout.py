"""Site-level holdout splits, so that models are evaluated on unseen sites.

Sites are sampled by the MD5 digest of their id and a seed, so splits are independent of row order and partitioning.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline

from sunweave.operators.blocks import take_top_n, add_row_numbers
from sunweave.operators.lookup import Lookup
from sunweave.operators.sites import distinct_sites
from sunweave.schema import SITE, TARGET
from sunweave.storage import checkpoint

DEFAULT_SEED = 42
DEFAULT_RATIO = 0.1


def site_digest_sql(seed: int) -> str:
    """Return SQL for the seeded hash that gives sites a deterministic pseudo-random order."""
    return f"md5({SITE} || ':{int(seed)}')"


def count_holdout_sites(n_sites: int, ratio: float | Fraction) -> int:
    """Return ``ratio * n_sites`` rounded up, using exact fractions because 0.07 * 100 exceeds 7 in floating point."""
    if not 0 <= ratio <= 1:
        raise ValueError(
            f"the share of held-out sites must lie between 0 and 1, not {ratio}"
        )
    return math.ceil(Fraction(str(ratio)) * n_sites)


def build_holdout_predicate(
    df: DataFrame, ratio: float = DEFAULT_RATIO, seed: int = DEFAULT_SEED
) -> str:
    """Build a SQL predicate that is true for rows of holdout sites and false for all others.

    The holdout sites have the smallest digests, so comparing against the largest of those avoids a join.
    """
    sites_df = checkpoint(distinct_sites(df)).withColumn(
        "digest", expr(site_digest_sql(seed))
    )
    holdout_sites_df = take_top_n(
        sites_df, ["digest", SITE], count_holdout_sites(sites_df.count(), ratio)
    )
    max_digest = holdout_sites_df.agg(F.max("digest")).first()[0]
    return f"nvl({site_digest_sql(seed)} <= '{max_digest or ''}', false)"


def split_by_site(
    df: DataFrame, ratio: float = DEFAULT_RATIO, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Split into training and validation sets by site. Rows without a site go to the training set."""
    is_holdout = build_holdout_predicate(df, ratio, seed)
    return df.filter(f"NOT {is_holdout}"), df.filter(is_holdout)


def assign_site_folds(df: DataFrame, n_folds: int, seed: int = DEFAULT_SEED) -> Lookup:
    """Assign sites round-robin to evenly sized folds."""
    ranked_df = _rank_by_digest(checkpoint(distinct_sites(df)), seed)
    return Lookup(ranked_df.selectExpr(SITE, f"int(draw % {n_folds}) AS fold"), [SITE])


def summarize_splits(
    df: DataFrame, percents: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Count sites, rows and labelled rows in the ``train``, ``val`` and ``full`` sets of each holdout, in one scan."""
    site_counts_df = checkpoint(
        df.groupBy(SITE).agg(
            count("*").alias("n_rows"), count(TARGET).alias("n_labelled")
        )
    )
    n_sites = site_counts_df.agg(count(SITE)).first()[0]
    summary_exprs = []
    for percent in percents:
        is_holdout = f"draw < {count_holdout_sites(n_sites, Fraction(percent, 100))}"
        for split, predicate in (
            ("train", f"NOT {is_holdout}"),
            ("val", is_holdout),
            ("full", "true"),
        ):
            summary_exprs.append(f"""struct(
                {percent} AS val_percent, '{split}' AS side, count({SITE}) FILTER (WHERE {predicate}) AS n_sites,
                nvl(sum(n_rows) FILTER (WHERE {predicate}), 0) AS n_rows,
                nvl(sum(n_labelled) FILTER (WHERE {predicate}), 0) AS n_labelled)""")
    return (
        _rank_by_digest(site_counts_df, seed)
        .selectExpr(f"array({', '.join(summary_exprs)}) AS sides")
        .select(inline("sides"))
    )


def _rank_by_digest(sites_df: DataFrame, seed: int) -> DataFrame:
    return add_row_numbers(
        sites_df.withColumn("digest", expr(site_digest_sql(seed))),
        ["digest", SITE],
        "draw",
    )
