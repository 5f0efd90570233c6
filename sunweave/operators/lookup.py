"""Joins between a large DataFrame and a lookup table with one row per key, such as a site or an hour."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from sunweave.schema import LINE_ID, MESSAGE_ID, ROW_ID, quote_identifier
from sunweave.storage import checkpoint, materialize

BROADCAST_LIMIT_KEY = "spark.sunweave.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_ROW_ID_COLUMNS = (ROW_ID, MESSAGE_ID, LINE_ID)
_BUCKETS_PER_TASK = 4
# Per-row overhead of the broadcast hash table, excluding the values.
_BYTES_PER_ENTRY = 48
# Caps the Bloom filter at the size of the default broadcast limit.
_MAX_BLOOM_WORDS = 2**20


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``table`` and rows whose key is definitely not.

    The Bloom filter has a bounded size, so its false positive rate grows with the number of keys.
    """
    dtypes = dict(table.dtypes)
    key_hash = f"xxhash64({', '.join(f'try_cast({quote_identifier(name)} AS {dtypes[name]})' for name in keys)})"
    word_index = expr(f"shiftrightunsigned({key_hash}, 18) % {_MAX_BLOOM_WORDS}")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = checkpoint(
        table.groupBy(word_index.alias("_word_no")).agg(bit_or(bit_mask).alias("_word"))
    )
    probed = df.withColumn("_word_no", word_index).join(
        broadcast(bloom_filter), "_word_no", "left"
    )
    may_match = col("_word").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    columns = list(map(quote_identifier, df.columns))
    return probed.filter(may_match).select(*columns), probed.filter(~may_match).select(
        *columns
    )


class Lookup:
    """A checkpointed lookup table, unique on ``keys``, whose estimated size determines the join strategy.

    Lookup tables grow with the data. A small one is broadcast to avoid shuffling the large side. A larger one uses
    a shuffle join in which skewed keys are salted to spread their rows over several tasks.
    The job that computes the table also estimates its size and evaluates the named aggregates in ``facts``.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], facts: Sequence[Column] = ()
    ):
        self.keys = list(keys)
        value_bytes = (
            _estimate_size_sql(quote_identifier(field.name), field.dataType)
            for field in table.schema
        )
        row_bytes = " + ".join([f"{_BYTES_PER_ENTRY}L", *value_bytes])
        observation = Observation()
        self.table = checkpoint(
            table.observe(
                observation, expr(f"nvl(sum({row_bytes}), 0) AS n_bytes"), *facts
            )
        )
        self.facts = observation.get
        self.is_empty = self.facts["n_bytes"] == 0
        self.is_broadcast = self.facts["n_bytes"] <= get_broadcast_limit(
            table.sparkSession
        )

    def attach(
        self, df: DataFrame, how: str = "left", keys_repeat: bool = True
    ) -> DataFrame:
        """Join the lookup table to ``df``, appending its columns; ``how`` is left, inner, left_semi or left_anti.

        Pass ``keys_repeat=False`` to skip skew detection when the join keys are unique in ``df``.
        """
        if self.is_broadcast:
            joined = df.join(broadcast(self.table), self.keys, how)
        elif keys_repeat:
            joined = self._join_salted(df, how)
        else:
            joined = df.join(self.table, self.keys, how)
        added_columns = [
            name
            for name in self.table.columns
            if name not in self.keys and how in ("left", "inner")
        ]
        return joined.selectExpr(*map(quote_identifier, [*df.columns, *added_columns]))

    def attach_for_reuse(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join like :meth:`attach`, but materialize a shuffle join so that repeated scans do not recompute it."""
        joined = self.attach(df, how)
        return joined if self.is_broadcast else materialize(joined, "joined")

    def narrow(self, df: DataFrame) -> DataFrame:
        """Drop unmatched rows without a shuffle. Exact for a broadcast table; otherwise false positives may remain."""
        return (
            self.attach(df, "left_semi")
            if self.is_broadcast
            else split_by_bloom_filter(df, self.table, self.keys)[0]
        )

    def _join_salted(self, df: DataFrame, how: str) -> DataFrame:
        n_buckets = _BUCKETS_PER_TASK * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        bucket_size = max(1, math.ceil(df.count() / n_buckets))
        key_hash = xxhash64(*self.keys)
        # Fewer than n_buckets keys can have more than bucket_size rows each, which bounds the size of this broadcast.
        skewed_keys = checkpoint(
            df.groupBy(key_hash.alias("_key_hash"))
            .count()
            .filter(col("count") > bucket_size)
            .select("_key_hash", ceil(col("count") / bucket_size).alias("_ways"))
        )

        def with_salt_count(side_df: DataFrame) -> DataFrame:
            return side_df.withColumn("_key_hash", key_hash).join(
                broadcast(skewed_keys), "_key_hash", "left"
            )

        salt_count = coalesce("_ways", lit(1))
        id_columns = [name for name in _ROW_ID_COLUMNS if name in df.columns] or map(
            quote_identifier, df.columns
        )
        salted_df = with_salt_count(df).withColumn(
            "_salt", pmod(xxhash64(*id_columns), salt_count)
        )
        replicated_table = with_salt_count(self.table).withColumn(
            "_salt", explode(sequence(lit(0), salt_count - 1))
        )
        return salted_df.join(
            replicated_table.drop("_key_hash", "_ways"), [*self.keys, "_salt"], how
        )


def _estimate_size_sql(value_sql: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates a value's size in bytes within a Spark row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + nvl(octet_length({value_sql}), 0)"
    if isinstance(data_type, AtomicType):
        return "8L"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _estimate_size_sql(
                        f"{value_sql}.{quote_identifier(field.name)}", field.dataType
                    )
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"nvl(aggregate({value_sql}, 24L, (total, item) -> total + {_estimate_size_sql('item', data_type.elementType)}), 8L)"
    raise TypeError(
        f"a lookup cannot measure a column of type {data_type.simpleString()}"
    )
