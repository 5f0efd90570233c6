"""Queries that compute training statistics and use them to impute and encode the training and test rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sunweave.operators import alignment
from sunweave.operators.alignment import (
    CLUSTER_CODE,
    build_category_codes,
    encode,
    filter_labelled,
    reindex,
)
from sunweave.operators.medians import (
    compute_approx_medians,
    compute_exact_medians,
    compute_median_values,
)
from sunweave.operators.sites import with_clusters
from sunweave.queries import sql
from sunweave.queries.packing import union_datasets
from sunweave.queries.tables import Tables
from sunweave.schema import CLUSTER, MEASUREMENTS, ROW_ID, SITE
from sunweave.session import run_concurrently


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact training median of each measurement, used to impute any remaining missing values."""
    return compute_exact_medians(
        filter_labelled(Tables(spark, data_dir).train), MEASUREMENTS
    )


TRAINING_MEDIANS_SQL = f"WITH labelled AS {sql.LABELLED} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) AS n_values, count(*) - count({name}) AS n_missing,
               coalesce(median({name}), 0) AS median
        FROM labelled"""
    for name in MEASUREMENTS
)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the training median of each measurement in a single scan."""
    return compute_approx_medians(
        filter_labelled(Tables(spark, data_dir).train), MEASUREMENTS
    )


def impute_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measurements in the labelled and test rows with the training medians."""
    tables = Tables(spark, data_dir)
    train_df = filter_labelled(tables.train)
    medians = compute_median_values(train_df, MEASUREMENTS)
    return reindex(
        union_datasets({"train": train_df, "test": tables.test}),
        MEASUREMENTS,
        medians,
        keep=["dataset", ROW_ID],
    )


IMPUTED_NUMERIC_SQL = f"""
    SELECT dataset, row_id, {sql.format_each("coalesce(r.{0}, m.{0}, 0) AS {0}", MEASUREMENTS)}
    FROM (SELECT 'train' AS dataset, * FROM {sql.LABELLED}
          UNION ALL BY NAME SELECT 'test' AS dataset, * FROM {sql.TEST}) r,
         (SELECT {sql.format_each("median({0}) AS {0}", MEASUREMENTS)} FROM {sql.LABELLED}) m"""


def impute_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing site IDs and clusters in the labelled and test rows with the most frequent training value."""
    train_df, combined_df = _load_categories(Tables(spark, data_dir))
    return alignment.impute_categories(
        combined_df, train_df, [SITE, CLUSTER]
    ).withColumnRenamed(CLUSTER, "cluster_label")


_CATEGORIES_CTE = f"""
    WITH train AS (SELECT * FROM {sql.clustered(sql.TRAIN, "LEFT")} WHERE nins IS NOT NULL),
    stacked AS (
        SELECT 'train' AS dataset, row_id, pv_id, cluster_no FROM train
        UNION ALL SELECT 'test', row_id, pv_id, cluster_no FROM {sql.clustered(sql.TEST, "LEFT")})"""
_MODE_TEMPLATE = "(SELECT {0} FROM train WHERE {0} IS NOT NULL GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1)"

IMPUTED_CATEGORIES_SQL = f"""{_CATEGORIES_CTE}
    SELECT dataset, row_id, coalesce(pv_id, {_MODE_TEMPLATE.format("pv_id")}, 'missing') AS pv_id,
           coalesce(cluster_no::TEXT, {_MODE_TEMPLATE.format("cluster_no")}::TEXT, 'missing') AS cluster_label
    FROM stacked"""


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode site and cluster as integer codes that are consistent across the labelled and test rows."""
    train_df, combined_df = _load_categories(Tables(spark, data_dir))
    site_codes, cluster_codes = run_concurrently(
        spark,
        lambda: build_category_codes(train_df, SITE, "pv_id_code"),
        lambda: build_category_codes(train_df, CLUSTER, CLUSTER_CODE),
    )
    encoded_df = encode(encode(combined_df, site_codes), cluster_codes)
    return encoded_df.select(
        "dataset",
        ROW_ID,
        col("pv_id_code").cast("int"),
        col(CLUSTER_CODE).cast("smallint"),
    )


_RANK_TEMPLATE = "(SELECT {0}, row_number() OVER (ORDER BY {0}) - 1 AS {0}_rank FROM train WHERE {0} IS NOT NULL GROUP BY {0})"

CATEGORY_CODES_SQL = f"""{_CATEGORIES_CTE}
    SELECT dataset, row_id, coalesce(pv_id_rank, -1)::INT AS pv_id_code,
           coalesce(cluster_no_rank, -1)::SMALLINT AS cluster_code
    FROM stacked LEFT JOIN {_RANK_TEMPLATE.format("pv_id")} USING (pv_id)
    LEFT JOIN {_RANK_TEMPLATE.format("cluster_no")} USING (cluster_no)"""


def _load_categories(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the site and cluster columns for the labelled rows, and for their union with the test rows."""
    centroids = tables.centroids
    train_df, test_df = run_concurrently(
        tables.spark,
        lambda: filter_labelled(
            with_clusters(tables.train, centroids, keep_unclustered=True)
        ).select(ROW_ID, SITE, CLUSTER),
        lambda: with_clusters(tables.test, centroids, keep_unclustered=True).select(
            ROW_ID, SITE, CLUSTER
        ),
    )
    return train_df, union_datasets({"train": train_df, "test": test_df})
