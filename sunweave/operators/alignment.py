"""Align DataFrames with the training schema, imputing and encoding from training statistics only."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_and, col, desc, lit, nvl

from sunweave.functions.centroids import MAX_CLUSTERS
from sunweave.functions.values import (
    double_literal_sql,
    clip_negative,
    presence_bitmasks,
    explode_presence_bitmasks,
    bitmask_column_names,
)
from sunweave.functions.weather import add_weather_interactions
from sunweave.operators.blocks import add_row_numbers
from sunweave.operators.engineering import get_feature_columns
from sunweave.operators.lookup import Lookup
from sunweave.operators.medians import compute_median_values
from sunweave.schema import (
    CLUSTER,
    LABEL,
    ROW_ID,
    TARGET,
    quote_identifier,
    require_columns,
)
from sunweave.session import run_concurrently
from sunweave.storage import checkpoint

log = logging.getLogger(__name__)

CLUSTER_CODE = "cluster_code"
UNKNOWN_CODE = -1
MISSING_CATEGORY = "missing"


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null target."""
    return df.filter(col(TARGET).isNotNull())


def add_label(df: DataFrame) -> DataFrame:
    """Add the training label: the target clipped at 0, since sensors read slightly negative at night."""
    return df.withColumn(LABEL, clip_negative(TARGET))


def reindex(
    df: DataFrame,
    features: Sequence[str],
    medians: Mapping[str, float],
    keep: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    """Select ``keep`` followed by ``features`` as doubles, imputing missing columns and nulls with ``medians``."""
    missing_columns = [name for name in features if name not in df.columns]
    dropped_columns = [name for name in df.columns if name not in (*keep, *features)]
    if missing_columns:
        log.warning(
            "absent features take their training median: %s", ", ".join(missing_columns)
        )
    if dropped_columns:
        log.info("dropped columns: %s", ", ".join(dropped_columns))
    input_columns = set(df.columns)
    imputed_exprs = (
        f"{_impute_sql(name, input_columns, medians)} AS {quote_identifier(name)}"
        for name in features
    )
    return df.selectExpr(*map(quote_identifier, keep), *imputed_exprs)


def align_to_model_features(
    df: DataFrame, train_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Align ``df`` with a weather model's ``features``, deriving those whose inputs exist and imputing the rest."""
    medians = compute_median_values(
        add_weather_interactions(filter_labelled(train_df)), features
    )
    return reindex(add_weather_interactions(df), features, medians)


def compute_mode(df: DataFrame, column: str):
    """Return the most frequent non-null value (the smallest on ties), or ``None`` if there is none."""
    counts_df = df.dropna(subset=[column]).groupBy(column).count()
    mode_row = counts_df.orderBy(desc("count"), column).first()
    return mode_row and mode_row[column]


def impute_categories(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Cast ``columns`` to string and fill nulls with the training mode, or with ``missing`` if there is none."""
    modes = run_concurrently(
        df.sparkSession,
        *(lambda name=name: compute_mode(train_df, name) for name in columns),
    )
    fill_values = (
        lit(MISSING_CATEGORY if mode is None else str(mode)) for mode in modes
    )
    return df.withColumns(
        {
            name: nvl(col(name).cast("string"), fill)
            for name, fill in zip(columns, fill_values)
        }
    )


def build_category_codes(
    train_df: DataFrame, column: str, output_column: str
) -> Lookup:
    """Build a lookup from each distinct training value of ``column`` to its rank, stored in ``output_column``."""
    categories_df = checkpoint(train_df.select(column).dropna().distinct())
    return Lookup(add_row_numbers(categories_df, [column], output_column), [column])


def encode(df: DataFrame, codes: Lookup) -> DataFrame:
    """Add the codes from :func:`build_category_codes`. Nulls and values unseen in training are encoded as -1."""
    return codes.attach(df).fillna(UNKNOWN_CODE, [codes.table.columns[-1]])


@dataclass(frozen=True)
class FeatureLayout:
    """A model's input specification: the ordered features, their imputation values and the cluster codes.

    It is saved with the model, so encoding and imputation are consistent across training, validation and live scoring.
    """

    features: Sequence[str]
    medians: Mapping[str, float]
    clusters: Sequence[int] = ()
    commonest_cluster: int | None = None

    @classmethod
    def fit(
        cls, train_df: DataFrame, scoring_df: DataFrame | None = None
    ) -> "FeatureLayout":
        """Fit the layout on the training data.

        Pass ``scoring_df`` if the layout will be applied to no other data; medians are then computed only for the
        features that have nulls in it.
        """
        columns = get_feature_columns(train_df)
        numeric_columns = [name for name in columns if name != CLUSTER]
        medians, cluster_sizes = run_concurrently(
            train_df.sparkSession,
            lambda: compute_median_values(
                train_df,
                (
                    numeric_columns
                    if scoring_df is None
                    else _find_columns_with_nulls(scoring_df, numeric_columns)
                ),
            ),
            lambda: _compute_cluster_sizes(train_df) if CLUSTER in columns else {},
        )
        features = [CLUSTER_CODE if name == CLUSTER else name for name in columns]
        return cls(
            features,
            medians,
            sorted(cluster_sizes),
            max(sorted(cluster_sizes), key=cluster_sizes.get, default=None),
        )

    @property
    def categorical(self) -> list[str]:
        """The names of the categorical features."""
        return [name for name in self.features if name == CLUSTER_CODE]

    def check(self, df: DataFrame, dataset: str) -> None:
        """Raise an error if ``df`` is missing any training feature."""
        required_columns = [
            CLUSTER if name == CLUSTER_CODE else name for name in self.features
        ]
        require_columns(
            df,
            required_columns,
            f"aligning the {dataset} data with the training features",
        )

    def feature_sql(self, df: DataFrame) -> dict[str, str]:
        """Map each feature to a SQL expression for its imputed value. Columns missing from ``df`` are treated as null."""
        input_columns = set(df.columns)
        return {
            name: (
                self._code_sql(input_columns)
                if name == CLUSTER_CODE
                else _impute_sql(name, input_columns, self.medians)
            )
            for name in self.features
        }

    def matrix(self, df: DataFrame, keep: Sequence[str] = (ROW_ID,)) -> DataFrame:
        """Select ``keep`` followed by the imputed features in order."""
        feature_exprs = (
            f"{expr} AS {quote_identifier(name)}"
            for name, expr in self.feature_sql(df).items()
        )
        return df.selectExpr(*map(quote_identifier, keep), *feature_exprs)

    def _code_sql(self, input_columns: set[str]) -> str:
        if not self.clusters:
            return f"smallint({UNKNOWN_CODE})"
        cluster_expr = f"nvl({CLUSTER if CLUSTER in input_columns else 'null'}, {self.commonest_cluster}L)"
        return f"smallint(array_position(array({', '.join(f'{cluster_id}L' for cluster_id in self.clusters)}), {cluster_expr}) - 1)"


def _impute_sql(
    name: str, input_columns: set[str], medians: Mapping[str, float]
) -> str:
    expr = quote_identifier(name) if name in input_columns else "null"
    return (
        f"coalesce(double({expr}), {double_literal_sql(medians[name])})"
        if name in medians
        else f"double({expr})"
    )


def _find_columns_with_nulls(df: DataFrame, columns: Sequence[str]) -> list[str]:
    presence_df = df.select(presence_bitmasks(columns)).agg(
        *(bit_and(mask).alias(mask) for mask in bitmask_column_names(columns))
    )
    return [
        columns[row.column_no]
        for row in explode_presence_bitmasks(presence_df, columns)
        .filter("NOT has_value")
        .collect()
    ]


def _compute_cluster_sizes(train_df: DataFrame) -> dict[int, int]:
    sizes = dict(
        train_df.dropna(subset=[CLUSTER])
        .groupBy(CLUSTER)
        .count()
        .take(MAX_CLUSTERS + 1)
    )
    if len(sizes) > MAX_CLUSTERS:
        raise ValueError(f"{CLUSTER} has more than {MAX_CLUSTERS} distinct values")
    return sizes
