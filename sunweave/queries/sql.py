"""SQL fragments for the queries. They favour simplicity over performance, using a single window or cross join."""

from collections.abc import Iterable, Sequence

from sunweave.operators.cluster_means import CLUSTER_MEASURES
from sunweave.schema import MEASUREMENTS, OBSERVATION_TYPES

CLUSTER_NUMBERS = range(10)
NUMERIC_COLUMNS = (*MEASUREMENTS, "energy", "nins")
MEAN_COLUMNS = [
    f"cluster_{cluster_no}_{measure}"
    for cluster_no in CLUSTER_NUMBERS
    for measure in CLUSTER_MEASURES
]
RATIO_COLUMNS = [f"cluster_{cluster_no}_ratio" for cluster_no in CLUSTER_NUMBERS]
FILLABLE_COLUMNS = [
    name for name in (*OBSERVATION_TYPES, "obs_hour") if name != "pv_id"
]
TEST_FILLABLE_COLUMNS = [
    *(name for name in FILLABLE_COLUMNS if name not in ("energy", "nins")),
    "snow_depth",
]
SITE_ORDER = "pv_id, obs_hour, row_id"
FIXED_BLEND = (
    "0.10::DOUBLE * p_leafwise + 0.88::DOUBLE * p_squared + 0.02::DOUBLE * p_absolute"
)


def format_each(template: str, names: Iterable) -> str:
    """Format the template with each name and join the results with commas."""
    return ", ".join(template.format(name) for name in names)


def nan_to_null(table: str, columns: Iterable[str]) -> str:
    """Return a subquery that replaces NaN with null in ``columns``."""
    return f"(SELECT * REPLACE ({format_each('CASE WHEN NOT isnan({0}) THEN {0} END AS {0}', columns)}) FROM {table})"


def clip_negatives(table: str, columns: Iterable[str]) -> str:
    """Return a subquery that replaces NaN with null and clips negative values to 0 in ``columns``."""
    template = "CASE WHEN {0} < 0 THEN 0 WHEN NOT isnan({0}) THEN {0} END AS {0}"
    return f"(SELECT * REPLACE ({format_each(template, columns)}) FROM {table})"


TRAIN = nan_to_null("pv_train", NUMERIC_COLUMNS)
TEST = nan_to_null("pv_test", (*MEASUREMENTS, "snow_depth"))
MESSAGES = f"(SELECT DISTINCT * FROM {nan_to_null('pv_feed', NUMERIC_COLUMNS)})"
LATEST_MESSAGES = f"""(
    SELECT pv_id, obs_time, msg_id, sent_at, count(*) OVER (PARTITION BY pv_id, obs_time) AS n_versions,
           * EXCLUDE (pv_id, obs_time, msg_id, sent_at)
    FROM {MESSAGES} WHERE pv_id IS NOT NULL AND obs_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pv_id, obs_time ORDER BY sent_at DESC NULLS LAST, msg_id DESC) = 1)"""
LABELLED = f"(SELECT * FROM {TRAIN} WHERE nins IS NOT NULL)"
VAL_OUTPUTS = clip_negatives(
    "val_predictions", ("p_leafwise", "p_squared", "p_absolute")
)
TEST_OUTPUTS = (
    f"(SELECT DISTINCT * FROM {clip_negatives('test_predictions', ['prediction'])})"
)
COMPARABLE = f"""(
    SELECT * FROM {VAL_OUTPUTS} JOIN {TRAIN} USING (row_id)
    WHERE nins + p_leafwise + p_squared + p_absolute IS NOT NULL)"""


def holdout_sites(percent: int) -> str:
    """Return a subquery that selects the IDs of the validation sites."""
    return f"""(
        SELECT pv_id FROM (SELECT DISTINCT pv_id FROM pv_train WHERE pv_id IS NOT NULL)
        QUALIFY row_number() OVER (ORDER BY md5(pv_id || ':42')) <= (count(*) OVER () * {percent} + 99) // 100)"""


TRAIN_SPLIT = f"(SELECT * FROM {TRAIN} ANTI JOIN {holdout_sites(10)} USING (pv_id))"
VAL_SPLIT = f"(SELECT * FROM {TRAIN} SEMI JOIN {holdout_sites(10)} USING (pv_id))"


def locations(table: str, order: str = "row_id") -> str:
    """Return a subquery that selects each site's first coordinate pair with no nulls."""
    return f"""(
        SELECT pv_id, {order} AS first_row_id, coord1, coord2 FROM {table}
        WHERE pv_id IS NOT NULL AND coord1 + coord2 IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY pv_id ORDER BY {order}) = 1)"""


def nearest(site_locations: str) -> str:
    """Return a subquery that assigns each site location to its nearest stored centroid."""
    return f"""(
        SELECT pv_id, s.coord1, s.coord2, cluster_no,
               sqrt(pow(s.coord1 - c.coord1, 2) + pow(s.coord2 - c.coord2, 2)) AS distance
        FROM {site_locations} s, cluster_centroids c
        QUALIFY row_number() OVER (PARTITION BY pv_id ORDER BY distance, cluster_no) = 1)"""


def clustered(
    table: str, join_type: str = "INNER", located_by: str | None = None
) -> str:
    """Return a subquery that adds the site's cluster and the observation hour to each row."""
    return f"""(
        SELECT r.*, cluster_no, date_trunc('hour', obs_time) AS obs_hour
        FROM {table} r {join_type} JOIN {nearest(locations(located_by or table))} USING (pv_id))"""


def hour_means(table: str, extra_aggs: str = "") -> str:
    """Return a subquery that averages clustered rows by hour and cluster."""
    return f"""(
        SELECT obs_hour, cluster_no, count(*) AS n_rows, {format_each("avg({0}) AS {0}", CLUSTER_MEASURES)} {extra_aggs}
        FROM {table} WHERE obs_hour IS NOT NULL GROUP BY obs_hour, cluster_no)"""


def wide_means(table: str) -> str:
    """Return a subquery that pivots the hourly cluster means to one row per hour."""
    agg_exprs = (
        f"avg({measure}) FILTER (cluster_no = {cluster_no}) AS cluster_{cluster_no}_{measure}"
        for cluster_no in CLUSTER_NUMBERS
        for measure in CLUSTER_MEASURES
    )
    return f"(SELECT obs_hour, {', '.join(agg_exprs)} FROM {table} WHERE obs_hour IS NOT NULL GROUP BY obs_hour)"


def with_ratios(table: str) -> str:
    """Return a subquery that adds each row's proximity ratio to every stored centroid."""
    ratio_template = "1 / pow(1 + sqrt(pow(coord1 - xs[{0} + 1], 2) + pow(coord2 - ys[{0} + 1], 2)), 2) AS cluster_{0}_ratio"
    centroids_sql = "SELECT list(coord1 ORDER BY cluster_no) xs, list(coord2 ORDER BY cluster_no) ys FROM cluster_centroids"
    return f"(SELECT r.*, {format_each(ratio_template, CLUSTER_NUMBERS)} FROM {table} r, ({centroids_sql}))"


def filled(
    table: str,
    columns: Sequence[str],
    ffill_window: str,
    bfill_window: str,
    later_first: bool,
) -> str:
    """Return a subquery that forward-fills nulls over ``ffill_window`` and backward-fills them over ``bfill_window``.

    The backward fill takes precedence if ``later_first`` is set.
    """
    fill_exprs = [
        "last_value({0} IGNORE NULLS) OVER earlier",
        "first_value({0} IGNORE NULLS) OVER later",
    ]
    template = f"coalesce({', '.join(reversed(fill_exprs) if later_first else fill_exprs)}) AS {{0}}"
    return f"""(
        SELECT * REPLACE ({format_each(template, columns)}) FROM {table}
        WINDOW earlier AS ({ffill_window} ROWS UNBOUNDED PRECEDING),
               later AS ({bfill_window} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))"""


def filled_in_clusters(
    table: str, columns: Sequence[str] = FILLABLE_COLUMNS, order: str = SITE_ORDER
) -> str:
    """Return a subquery that forward-fills, then backward-fills, nulls within each cluster."""
    window = f"PARTITION BY cluster_no ORDER BY {order}"
    return filled(table, columns, window, window, later_first=False)


def numbered_by_hour(table: str) -> str:
    """Return a subquery that adds a zero-based position to clustered rows, ordered by cluster and hour."""
    return f"""(
        SELECT row_id, row_number() OVER (ORDER BY cluster_no, obs_hour, row_id) - 1 AS position, * EXCLUDE (row_id)
        FROM {table})"""


def cluster_features(
    table: str,
    means_source: str,
    base_columns: Sequence[str] = FILLABLE_COLUMNS,
    order: str = SITE_ORDER,
) -> str:
    """Return a subquery that adds hourly means from ``means_source`` and proximity ratios, then fills nulls per cluster."""
    with_means = (
        f"(SELECT * FROM {table} LEFT JOIN {wide_means(means_source)} USING (obs_hour))"
    )
    return filled_in_clusters(
        with_ratios(with_means), [*base_columns, *MEAN_COLUMNS, *RATIO_COLUMNS], order
    )


CLUSTER_ARRAYS = ", ".join(
    f"[{format_each('cluster_{0}_' + name, CLUSTER_NUMBERS)}] AS cluster_{name}"
    for name in (*CLUSTER_MEASURES, "ratio")
)


def filled_in_sites(
    table: str, columns: Sequence[str], order: str = "obs_time, row_id"
) -> str:
    """Return a subquery that backward-fills, then forward-fills, nulls within each site."""
    window = f"PARTITION BY pv_id ORDER BY {order}"
    return filled(table, columns, window, window, later_first=True)


def filled_across_sites(table: str, columns: Sequence[str]) -> str:
    """Return a subquery that backward-fills nulls within each site, then forward-fills them across sites."""
    masked = f"(SELECT * REPLACE ({format_each('CASE WHEN pv_id IS NOT NULL THEN {0} END AS {0}', columns)}) FROM {table})"
    global_window = "ORDER BY pv_id, obs_time, row_id"
    site_window = "PARTITION BY pv_id ORDER BY obs_time, row_id"
    return filled(masked, columns, global_window, site_window, later_first=True)
