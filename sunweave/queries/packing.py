"""Helpers that make wide feature tables compact by packing related columns into arrays."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sunweave.functions.centroids import Centroids, cluster_column
from sunweave.operators.cluster_means import CLUSTER_MEASURES
from sunweave.schema import MEASURED_TARGET, quote_identifier


def get_cluster_array_columns(centroids: Centroids) -> dict[str, list[str]]:
    """Map the array name of each hourly mean and of the proximity ratio to its per-cluster columns."""
    return {
        f"cluster_{measure}": [
            cluster_column(cluster_no, measure) for cluster_no in centroids.numbers
        ]
        for measure in (*CLUSTER_MEASURES, "ratio")
    }


def pack_columns(
    df: DataFrame, column_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace each column group with an array at the position of its first column, and drop ``MEASURED_TARGET``."""
    array_exprs = {
        columns[0]: f"array({', '.join(map(quote_identifier, columns))}) AS {alias}"
        for alias, columns in column_groups.items()
    }
    dropped_columns = {
        MEASURED_TARGET,
        *(name for columns in column_groups.values() for name in columns[1:]),
    }
    return df.selectExpr(
        *(
            array_exprs.get(name, quote_identifier(name))
            for name in df.columns
            if name not in dropped_columns
        )
    )


def union_datasets(
    datasets: Mapping[str, DataFrame], name_column: str = "dataset"
) -> DataFrame:
    """Union the datasets by column name, keeping the first dataset's columns and prepending a dataset name column."""
    tagged_dfs = [
        df.select(lit(name).alias(name_column), "*") for name, df in datasets.items()
    ]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    return union_df.selectExpr(*map(quote_identifier, tagged_dfs[0].columns))
