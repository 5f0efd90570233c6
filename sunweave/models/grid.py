"""Quantisation of feature vectors to one byte per value, ahead of MLlib's own, much coarser binning.

Each value is rounded to its feature's nearest quantisation *level*. MLlib splits midway between adjacent values, which
is also where the nearest level changes, so the fitted trees apply directly to the original values.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from sunweave.schema import ROW_ID, to_ddl

N_LEVELS = 256
VALUES = "values"

_CODES_COL = "_codes"
# Twice the sample size MLlib uses to compute its bin boundaries.
_SAMPLE_SIZE = 20_000


@dataclass(frozen=True)
class ValueGrid:
    """Up to ``N_LEVELS`` quantisation levels per feature, in ascending order."""

    levels: Sequence[np.ndarray]

    @classmethod
    def fit(
        cls, df: DataFrame, n_rows: int, n_categories: Mapping[int, int]
    ) -> "ValueGrid":
        """Fit the levels on a bounded sample of the ``VALUES`` column, selected by hashing ``row_id``.

        ``n_categories`` maps each categorical feature's index to its cardinality; every zero-based category gets a level.
        """
        sample_df = df.filter(
            xxhash64(ROW_ID, lit(N_LEVELS)) % math.ceil(n_rows / _SAMPLE_SIZE) == 0
        )
        sample = _to_matrix(sample_df.select(VALUES).toArrow()[VALUES].combine_chunks())
        columns = (
            np.arange(n_categories[idx]) if idx in n_categories else values
            for idx, values in enumerate(sample.T)
        )
        return cls([_compute_quantisation_levels(column) for column in columns])

    @property
    def limits(self) -> list[np.ndarray]:
        """The inclusive upper bound of every level except the last, per feature."""
        return [
            feature_levels[:-1] / 2 + feature_levels[1:] / 2
            for feature_levels in self.levels
        ]

    def codes(self, arrays: pa.Array) -> np.ndarray:
        """Return the index of each value's nearest level, as a matrix of shape (n_features, n_rows)."""
        values = _to_matrix(arrays)
        if not np.isfinite(values).all():
            raise ValueError("a feature is missing or infinite")
        return np.stack(
            [
                bounds.searchsorted(column).astype(np.uint8)
                for bounds, column in zip(self.limits, values.T)
            ]
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the ``VALUES`` column with a binary column of nearest-level indices."""

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                buffers = [None, pa.py_buffer(self.codes(batch[VALUES]).T.tobytes())]
                codes_array = pa.Array.from_buffers(
                    pa.binary(len(self.levels)), len(batch), buffers
                )
                yield batch.drop_columns(VALUES).append_column(
                    _CODES_COL, codes_array.cast(pa.binary())
                )

        return df.mapInArrow(
            encode_batches,
            to_ddl({**dict(df.drop(VALUES).dtypes), _CODES_COL: "binary"}),
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Replace the encoded level indices with a ``VALUES`` column of quantised values."""
        levels = np.concatenate(self.levels, dtype=np.float64)
        offsets = np.cumsum([0, *map(len, self.levels[:-1])])

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = np.frombuffer(
                    b"".join(batch[_CODES_COL].to_numpy(zero_copy_only=False)), np.uint8
                )
                values = levels.take(codes.reshape(-1, len(offsets)) + offsets).ravel()
                values_array = pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1, dtype=np.int32) * len(offsets), values
                )
                yield batch.drop_columns(_CODES_COL).append_column(VALUES, values_array)

        return encoded_df.mapInArrow(
            decode_batches,
            to_ddl(
                {**dict(encoded_df.drop(_CODES_COL).dtypes), VALUES: "array<double>"}
            ),
        )


def _to_matrix(arrays: pa.Array) -> np.ndarray:
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def _compute_quantisation_levels(values: np.ndarray) -> np.ndarray:
    """Return all distinct values if they fit, else quantiles, filling in for duplicates with quantiles of the distinct values."""
    distinct = np.unique(values)
    if len(distinct) <= N_LEVELS:
        return distinct
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, N_LEVELS), method="nearest")
    )
    return np.union1d(
        quantiles,
        np.quantile(
            distinct, np.linspace(0, 1, N_LEVELS - len(quantiles)), method="nearest"
        ),
    )
