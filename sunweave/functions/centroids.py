"""Location cluster centroids and the distance features derived from them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from sunweave.functions.values import double_literal_sql
from sunweave.schema import CLUSTER, COORDINATES, require_columns
from sunweave.session import create_small_df

# Each cluster adds four feature columns, so practical cluster counts are far below this limit.
MAX_CLUSTERS = 1000


def cluster_column(cluster_id: int, metric: str) -> str:
    """Return the name of the feature column for a cluster's mean or proximity."""
    return f"cluster_{cluster_id}_{metric}"


@dataclass(frozen=True)
class Centroids:
    """Centroids keyed by cluster id. They are inlined into query plans as literals, so distances need no join."""

    points: Mapping[int, tuple[float, float]]

    @classmethod
    def from_table(cls, df: DataFrame) -> "Centroids":
        """Load centroids from a DataFrame with columns ``cluster_no``, ``coord1`` and ``coord2``."""
        require_columns(df, (CLUSTER, *COORDINATES), "a centroid table")
        rows = df.select(CLUSTER, *COORDINATES).take(MAX_CLUSTERS + 1)
        if not 0 < len(rows) <= MAX_CLUSTERS:
            raise ValueError(
                f"a centroid table must hold between 1 and {MAX_CLUSTERS} centres"
            )
        return cls(
            {cluster_id: (coord1, coord2) for cluster_id, coord1, coord2 in rows}
        )

    @property
    def numbers(self) -> list[int]:
        """The cluster ids in ascending order."""
        return sorted(self.points)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per centroid."""
        rows = [(cluster_id, *self.points[cluster_id]) for cluster_id in self.numbers]
        return create_small_df(
            spark, rows, f"{CLUSTER} bigint, coord1 double, coord2 double"
        )

    def nearest(self) -> Column:
        """Return a struct of ``squared_distance`` and ``cluster_no`` for each row's nearest centroid.

        Ties are broken by the lowest cluster id. The result is null if either coordinate is null.
        """
        centroids_sql = ", ".join(
            f"struct({cluster_id}L AS number, {double_literal_sql(x)} AS x, {double_literal_sql(y)} AS y)"
            for cluster_id, (x, y) in self.points.items()
        )
        return expr(f"""
            if(coord1 IS NULL OR coord2 IS NULL, null, array_min(transform(array({centroids_sql}), c -> struct(
                (coord1 - c.x) * (coord1 - c.x) + (coord2 - c.y) * (coord2 - c.y) AS squared_distance,
                c.number AS {CLUSTER}))))""")

    def add_closeness(
        self, df: DataFrame, coord_cols: Sequence[str] = COORDINATES
    ) -> DataFrame:
        """Add ``cluster_<n>_ratio`` for each centroid: 1 / (1 + distance)^2, measured from ``coord_cols``."""
        ratios = {}
        for cluster_id in self.numbers:
            x, y = map(double_literal_sql, self.points[cluster_id])
            distance = (
                f"sqrt(pow({coord_cols[0]} - {x}, 2) + pow({coord_cols[1]} - {y}, 2))"
            )
            ratios[cluster_column(cluster_id, "ratio")] = expr(
                f"1 / pow(1 + {distance}, 2)"
            )
        return df.withColumns(ratios)
