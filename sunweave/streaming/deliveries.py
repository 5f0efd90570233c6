"""Streaming ingestion of CSV deliveries from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sunweave.plans.ingest import DeliveryTables, accepted_and_rejected
from sunweave.session import run_concurrently
from sunweave.sources.deliveries import (
    TEXT_OPTIONS,
    summarize_by_file,
    add_file_name_and_line_number,
    parse_deliveries,
)
from sunweave.sources.file_order import with_file_metadata
from sunweave.sources.stored import AppendTable
from sunweave.storage import checkpoint
from sunweave.streaming.runner import FILES_PER_BATCH, start


class StreamingIngestion(DeliveryTables):
    """Ingests a landing directory into observation and quarantine tables, with a per-file audit table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.spark = spark
        self.folder = folder
        self.account = AppendTable(spark, f"{folder}/account")

    def follow(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> list[StreamingQuery]:
        """Start ingesting each file exactly once. Files must appear atomically, such as by a rename or an upload."""
        reader = self.spark.readStream.options(
            **TEXT_OPTIONS, maxFilesPerTrigger=files_per_batch
        )
        text_df = with_file_metadata(reader.text(landing_dir))

        def ingest_batch(batch_df: DataFrame, tag: str) -> None:
            lines_df = add_file_name_and_line_number(batch_df, landing_dir)
            parsed_df = checkpoint(parse_deliveries(lines_df))
            accepted_df, rejected_df = accepted_and_rejected(parsed_df)
            run_concurrently(
                self.spark,
                lambda: self.observations.append(accepted_df, tag),
                lambda: self.quarantine.append(rejected_df, tag),
                lambda: self.account.append(
                    summarize_by_file(lines_df, parsed_df), tag
                ),
            )

        return [
            start(
                text_df,
                f"{self.folder}/progress",
                ingest_batch,
                "append",
                trigger_interval,
            )
        ]

    def read(self) -> DataFrame:
        """Read the audit table, which has one row per file."""
        return self.account.read()
