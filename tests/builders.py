"""Builders for small synthetic DataFrames, and other test helpers."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sunweave.operators import blocks
from sunweave.schema import FEED_TYPES, LABELLED_TYPES, to_ddl
from sunweave.session import create_small_df

NOON = datetime(2024, 6, 1, 12)


def hours_after_noon(hours: float) -> datetime:
    """Return the timestamp ``hours`` after noon on a fixed summer day."""
    return NOON + timedelta(hours=hours)


def observations(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build labelled observations. ``row_id`` defaults to the row's position; other omitted columns are null."""
    rows_with_ids = [{"row_id": row_id, **row} for row_id, row in enumerate(rows)]
    return create_small_df(
        spark,
        [[row.get(name) for name in LABELLED_TYPES] for row in rows_with_ids],
        to_ddl(LABELLED_TYPES),
    )


def make_feed_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a DataFrame of feed messages. Omitted columns are null."""
    return create_small_df(
        spark,
        [[row.get(name) for name in FEED_TYPES] for row in rows],
        to_ddl(FEED_TYPES),
    )


def collect_column(df: DataFrame, column: str, order_by: str = "row_id") -> list:
    """Collect one column's values, sorted by ``order_by``."""
    return [row[column] for row in df.orderBy(order_by).collect()]


def use_small_blocks(monkeypatch, n_blocks: int = 7) -> None:
    """Split even tiny inputs into several blocks, so that gaps and groups cross block boundaries."""
    monkeypatch.setattr(
        blocks, "block_count", lambda spark, n_rows: max(1, min(n_rows, n_blocks))
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the plan and return the total number of shuffle records written."""

    def count_in_subtree(node) -> int:
        plan_accessors = {
            "AdaptiveSparkPlan": "executedPlan",
            "ShuffleQueryStage": "plan",
            "ResultQueryStage": "plan",
        }
        if node.nodeName() in plan_accessors:
            return count_in_subtree(getattr(node, plan_accessors[node.nodeName()])())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            count_in_subtree(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())
