"""Write and read the train/validation split, which holds out whole sites."""

import logging
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from sunweave.operators.holdout import (
    DEFAULT_RATIO,
    DEFAULT_SEED,
    build_holdout_predicate,
)
from sunweave.schema import ROW_ID, SITE
from sunweave.session import run_concurrently, use_all_cores
from sunweave.sources.csv_files import write_csv
from sunweave.sources.observations import ObservationSource
from sunweave.sources.versions import (
    MissingOutputError,
    VersionedOutput,
    compute_fingerprint,
)
from sunweave.storage import write_compact_parquet

log = logging.getLogger(__name__)

SPLIT_NAMES = ("train", "val")
SPLIT_FORMATS = ("csv", "csv.gz", "parquet", "view")

_CSV_CODECS = {"csv": None, "csv.gz": "gzip"}


def split_sites(
    source: ObservationSource,
    output_dir: str,
    ratio: float = DEFAULT_RATIO,
    seed: int = DEFAULT_SEED,
    file_format: str = "csv",
) -> dict[str, bool]:
    """Write ``train`` and ``val`` directories with disjoint sites, and return whether each split had to be written.

    The ``view`` format stores only the site selection and reads rows from the source, so the source must not change
    afterwards. Existing output is reused if the data and settings are unchanged, and replaced otherwise.
    """
    if file_format not in SPLIT_FORMATS:
        raise ValueError(
            f"the format must be one of {', '.join(SPLIT_FORMATS)}, not {file_format!r}"
        )
    spark = source.spark
    fingerprint = compute_fingerprint(source.tag, ratio, seed, file_format)
    outputs = {
        split: VersionedOutput(spark, f"{output_dir}/{split}") for split in SPLIT_NAMES
    }
    if all(output.is_current(fingerprint) for output in outputs.values()):
        return dict.fromkeys(SPLIT_NAMES, False)
    holdout_predicate = build_holdout_predicate(source.rows, ratio, seed)
    predicates = {"train": f"NOT {holdout_predicate}", "val": holdout_predicate}

    def write_split(split: str, path: str) -> None:
        if file_format == "view":
            source.write_view(predicates[split], path)
        elif file_format in _CSV_CODECS:
            write_csv(
                use_all_cores(source.rows.filter(predicates[split]), ROW_ID),
                path,
                codec=_CSV_CODECS[file_format],
            )
        else:
            write_compact_parquet(
                use_all_cores(source.rows.filter(predicates[split]), ROW_ID), path
            )

    def log_split_sizes() -> None:
        site_counts_df = source.rows.groupBy(SITE).count()
        for is_val, n_rows, n_sites in (
            site_counts_df.groupBy(expr(holdout_predicate))
            .agg(F.sum("count"), count(SITE))
            .collect()
        ):
            log.info(
                "%s side: %d rows of %d sites",
                "val" if is_val else "train",
                n_rows,
                n_sites,
            )

    write_tasks = (
        partial(outputs[split].ensure, partial(write_split, split), fingerprint)
        for split in SPLIT_NAMES
    )
    return dict(
        zip(SPLIT_NAMES, run_concurrently(spark, *write_tasks, log_split_sizes))
    )


def read_split(spark: SparkSession, split_dir: str) -> dict[str, ObservationSource]:
    """Read the train and validation splits. Raise unless both come from the same run, as sites could otherwise overlap."""
    if (
        len(
            {
                VersionedOutput(spark, f"{split_dir}/{split}").current().tag
                for split in SPLIT_NAMES
            }
        )
        > 1
    ):
        raise MissingOutputError(
            f"the two sides in {split_dir} come from different runs; split again"
        )
    return {
        split: ObservationSource(spark, f"{split_dir}/{split}") for split in SPLIT_NAMES
    }
