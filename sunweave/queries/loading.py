"""Queries that load, split and sort observations."""

from pyspark.sql import DataFrame, SparkSession

from sunweave.functions.clock import to_utc
from sunweave.operators.audits import audit_row_order, compare_columns
from sunweave.operators.holdout import summarize_splits
from sunweave.operators.ordering import with_positions
from sunweave.operators.sites import with_clusters
from sunweave.plans.ingest import ingest_deliveries
from sunweave.plans.split import read_split, split_sites
from sunweave.queries import sql
from sunweave.queries.packing import union_datasets
from sunweave.queries.tables import Tables
from sunweave.schema import FILE_NAME, LINE_ID, OBSERVATION_TYPES, ROW_ID, SITE, TIME
from sunweave.sources.deliveries import STATUS
from sunweave.sources.observations import read_observations


def ingest_observation_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV deliveries and return each line's validation status, with typed values for accepted lines."""
    tables = Tables(spark, data_dir)
    ingest_result = ingest_deliveries(
        tables.read("pv_csv_lines"), tables.output("deliveries")
    )
    return ingest_result.all_lines().select(
        LINE_ID, FILE_NAME, STATUS, *OBSERVATION_TYPES
    )


_NULL_IF_MISSING_TEMPLATE = (
    "list_filter([{0}], lambda f: f NOT IN ('', 'NaN', 'nan', 'NA', 'null'))[1]"
)
_TEXT_FIELD_TEMPLATE = _NULL_IF_MISSING_TEMPLATE.format(
    "fields[list_position(names, '{0}')]"
)
_TRIMMED_FIELD_TEMPLATE = _NULL_IF_MISSING_TEMPLATE.format(
    "trim(fields[list_position(names, '{0}')], ' ')"
)
_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:([+-])([01]\d|2[0-3]):([0-5]\d))?$"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

PARSED_LINES_SQL = f"""
    WITH split AS (
        SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1) AS raw,
               list_transform(raw, lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) AS fields
        FROM pv_csv_lines),
    body AS (
        SELECT *, first(fields) OVER file AS names FROM split
        WINDOW file AS (PARTITION BY file_name ORDER BY line_id)
        QUALIFY row_number() OVER file > 1 AND line_text != ''),
    texts AS (
        SELECT *, {_TEXT_FIELD_TEMPLATE.format("pv_id")} AS pv_id, {_TEXT_FIELD_TEMPLATE.format("type")} AS obs_type,
               {sql.format_each(_TRIMMED_FIELD_TEMPLATE + " AS {0}_text", ("time", *sql.NUMERIC_COLUMNS))},
               unnest(regexp_extract(time_text, '{_TIMESTAMP_PATTERN}', ['clock', 'sign', 'hh', 'mm']))
        FROM body),
    typed AS (
        SELECT *, {sql.format_each("try_cast({0}_text AS DOUBLE) AS {0}", sql.NUMERIC_COLUMNS)},
               try_cast(clock AS TIMESTAMP) + to_minutes(coalesce(
                   540 - try_cast(sign || hh AS INT) * 60 - try_cast(sign || mm AS INT), 0)) AS obs_time,
               CASE
                 WHEN NOT list_has_all(names, ['time', 'pv_id', 'coord1', 'coord2']) THEN 'missing_columns'
                 WHEN len(fields) != len(names) OR array_to_string(raw, ',') != line_text THEN 'bad_shape'
                 WHEN time_text IS NOT NULL AND obs_time IS NULL THEN 'bad_value'
                 WHEN len(list_filter([{sql.format_each("{0}_text", sql.NUMERIC_COLUMNS)}],
                                      lambda n: NOT regexp_full_match(n, '{_NUMBER_PATTERN}'))) > 0 THEN 'bad_value'
                 ELSE 'ok'
               END AS status
        FROM texts)
    SELECT line_id, file_name, status, {sql.format_each("CASE WHEN status = 'ok' THEN {0} END AS {0}", OBSERVATION_TYPES)}
    FROM typed"""


def trial_subset_load(
    spark: SparkSession, data_dir: str, row_limit: int | None = 100
) -> DataFrame:
    """Load the first ``row_limit`` rows of the training and test files for a trial run, adding a UTC timestamp."""
    tables = Tables(spark, data_dir)
    df = union_datasets(
        {
            name: read_observations(spark, tables.path(f"pv_{name}"), row_limit)
            for name in ("train", "test")
        }
    )
    return df.select("dataset", ROW_ID, to_utc().alias("utc_time"), *OBSERVATION_TYPES)


FIRST_ROWS_SQL = f"""
    SELECT dataset, row_id, obs_time - INTERVAL 9 HOUR AS utc_time, {", ".join(OBSERVATION_TYPES)}
    FROM ((SELECT 'train' AS dataset, * FROM {sql.TRAIN} ORDER BY row_id LIMIT 100)
          UNION ALL BY NAME (SELECT 'test' AS dataset, * FROM {sql.TEST} ORDER BY row_id LIMIT 100))"""


def split_sites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled rows by site into two CSV directories and read both back, with the split name in ``side``."""
    tables = Tables(spark, data_dir)
    split_dir = tables.output("split")
    split_sites(tables.source("pv_train"), split_dir)
    splits = {
        name: read_observations(spark, source.path)
        for name, source in read_split(spark, split_dir).items()
    }
    return union_datasets(splits, "side").select(ROW_ID, "side", *OBSERVATION_TYPES)


SPLIT_ROWS_SQL = f"""
    SELECT row_id, 'train' AS side, * EXCLUDE (row_id) FROM {sql.TRAIN_SPLIT}
    UNION ALL SELECT row_id, 'val', * EXCLUDE (row_id) FROM {sql.VAL_SPLIT}"""


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sites, rows and labelled rows per split for the 10% and 4% holdouts."""
    return summarize_splits(Tables(spark, data_dir).train, percents=(10, 4))


SPLIT_SIZES_SQL = " UNION ALL ".join(
    f"""SELECT {percent} AS val_percent, '{split_name}' AS side, count(DISTINCT pv_id) AS n_sites, count(*) AS n_rows,
               count(nins) AS n_labelled
        FROM {sql.TRAIN} {join_type} JOIN {sql.holdout_sites(percent)} USING (pv_id)"""
    for percent in (10, 4)
    for split_name, join_type in (("train", "ANTI"), ("val", "SEMI"), ("full", "LEFT"))
)


def sort_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled row's position by site and time, plus its file position for restoring the original order."""
    return with_positions(Tables(spark, data_dir).train.select(ROW_ID, TIME, SITE))


SORTED_POSITIONS_SQL = """
    SELECT row_id, obs_time, pv_id, row_number() OVER (ORDER BY pv_id, obs_time, row_id) - 1 AS sorted_position,
           row_number() OVER (ORDER BY row_id) - 1 AS file_position
    FROM pv_train"""


def row_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which test rows the clustering stage drops and which change position as a result."""
    tables = Tables(spark, data_dir)
    return audit_row_order(
        with_clusters(tables.test, tables.centroids, keep_unclustered=True)
    )


ROW_SHIFTS_SQL = f"""
    SELECT row_id, cluster_no, row_number() OVER (ORDER BY row_id) - 1 AS position_before,
           CASE WHEN cluster_no IS NOT NULL THEN count(cluster_no) OVER (ORDER BY row_id) - 1 END AS position_after,
           CASE WHEN cluster_no IS NULL THEN 'lost' WHEN position_before = position_after THEN 'same'
                ELSE 'shifted' END AS status
    FROM {sql.clustered(sql.TEST, "LEFT")}"""


def compare_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the columns of the training and test tables, with the non-null count of each."""
    tables = Tables(spark, data_dir)
    return compare_columns(tables.read("pv_train"), tables.read("pv_test"))


_NON_NULL_COUNTS_TEMPLATE = "(UNPIVOT (SELECT count(COLUMNS(*)) FROM {0}) ON COLUMNS(*) INTO NAME column_name VALUE {1})"
COLUMN_COMPARISON_SQL = f"""
    SELECT column_name,
           CASE WHEN nonnull_test IS NULL THEN 'missing' WHEN nonnull_train IS NULL THEN 'extra'
                ELSE 'common' END AS status,
           nonnull_train, nonnull_test
    FROM {_NON_NULL_COUNTS_TEMPLATE.format(sql.TRAIN, "nonnull_train")}
    FULL JOIN {_NON_NULL_COUNTS_TEMPLATE.format(sql.TEST, "nonnull_test")} USING (column_name)"""
