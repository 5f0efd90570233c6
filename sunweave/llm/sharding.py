"""Byte-balanced sharding over a fixed number of virtual slots.

Records are hashed to slots independently of the number of shards. A small, versioned map assigns each slot to a
shard, so rebalancing updates the map and moves only the records in reassigned slots. Only the per-slot byte counts,
a few thousand numbers, are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from sunweave import storage
from sunweave.llm.corpus import DOC_ID, ROW, TEXT, text_or_empty
from sunweave.llm.scans import SUM, add_prefix_totals

_UNASSIGNED = -1
_ORDER_BLOCK_BITS = 12


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    Records are hashed by text, so duplicates share a shard. The exception is the hot slots listed in ``scattered``,
    which would fill over half a shard: their records are salted with the document id and rehashed across all slots.
    """

    version: int
    n_shards: int
    shards: tuple[int, ...]
    scattered: tuple[int, ...] = ()

    @classmethod
    def blank(cls, n_slots: int = 4096) -> "SlotMap":
        """Create a map with all slots unassigned. Allow a few hundred slots per shard at the maximum shard count."""
        return cls(version=0, n_shards=0, shards=(_UNASSIGNED,) * n_slots)

    @classmethod
    def load(
        cls, spark: SparkSession, directory: str, version: int | None = None
    ) -> "SlotMap":
        """Load the given version from ``directory``, defaulting to the latest."""
        names = storage.list_names(
            spark,
            directory,
            "slots-*.json" if version is None else _slot_map_file_name(version),
        )
        if not names:
            raise FileNotFoundError(f"{directory} holds no such slot map")
        payload = storage.read_json(spark, f"{directory}/{names[-1]}")
        return cls(
            payload["version"],
            payload["n_shards"],
            tuple(payload["shards"]),
            tuple(payload["scattered"]),
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write this version to ``directory``. Fails if it exists, so concurrent updates cannot overwrite it."""
        storage.write_json(
            spark, f"{directory}/{_slot_map_file_name(self.version)}", asdict(self)
        )

    def slot_of(self, text_hash: Column, doc_id: Column) -> Column:
        """Return the virtual slot for a record."""
        n_slots = lit(len(self.shards))
        base_slot = pmod(text_hash, n_slots)
        salted_slot = pmod(xxhash64(text_hash, doc_id), n_slots)
        return (
            when(base_slot.isin(*self.scattered), salted_slot)
            .otherwise(base_slot)
            .cast("int")
        )

    def shard_of(self, slot: Column) -> Column:
        """Return the shard assigned to a virtual slot."""
        return get(from_json(lit(str(list(self.shards))), "array<int>"), slot)


def _slot_map_file_name(version: int) -> str:
    return f"slots-{version:08d}.json"


def build_manifest(documents_df: DataFrame) -> DataFrame:
    """Build the sharding manifest: id, ``size`` (UTF-8 bytes plus a separator), ``text_crc32`` and ``text_hash``.

    Null text gets the same size and checksum as an empty string. Only the id and text columns are read.
    """
    text_bytes = text_or_empty().cast("binary")
    return documents_df.select(
        DOC_ID,
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(TEXT).alias("text_hash"),
    )


def rebalance(
    manifest_df: DataFrame,
    n_shards: int,
    previous: SlotMap | None = None,
    tolerance: float = 0.01,
) -> SlotMap:
    """Return the next version of ``previous`` (or an initial map), balancing bytes across ``n_shards`` shards.

    A slot moves only if its shard was removed or exceeds the smallest shard by more than ``tolerance`` times the mean
    shard size. With an empty manifest, slots are distributed evenly across shards.
    """
    previous = previous or SlotMap.blank()
    if not 0 < n_shards <= len(previous.shards):
        raise ValueError(f"{len(previous.shards)} slots cannot make {n_shards} shards")
    new_map = replace(previous, version=previous.version + 1, n_shards=n_shards)
    slot_sizes = _bytes_per_slot(manifest_df, new_map)
    skew_threshold = sum(slot_sizes) / n_shards / 2
    if hot_slots := {
        slot for slot, size in enumerate(slot_sizes) if size > skew_threshold
    } - set(new_map.scattered):
        new_map = replace(
            new_map, scattered=tuple(sorted({*new_map.scattered, *hot_slots}))
        )
        slot_sizes = _bytes_per_slot(manifest_df, new_map)
    # Give empty slots a small weight so they are balanced too and future records are distributed evenly.
    weights = [size + 1 / len(slot_sizes) for size in slot_sizes]
    return replace(
        new_map, shards=_reassign_slots(new_map.shards, weights, n_shards, tolerance)
    )


def _bytes_per_slot(manifest_df: DataFrame, slot_map: SlotMap) -> list[int]:
    slot_sizes = dict(
        manifest_df.groupBy(slot_map.slot_of(col("text_hash"), col(DOC_ID)))
        .sum("size")
        .collect()
    )
    return [slot_sizes.get(slot, 0) for slot in range(len(slot_map.shards))]


def _reassign_slots(
    shards: Sequence[int], weights: Sequence[float], n_shards: int, tolerance: float
) -> tuple[int, ...]:
    """Place unassigned slots, largest first, on the least loaded shard, then move slots off overloaded shards."""
    shard_slots = [[] for _ in range(n_shards)]
    loads = [0.0] * n_shards

    def assign_slot(slot: int, shard: int) -> None:
        shard_slots[shard].append(slot)
        loads[shard] += weights[slot]

    for slot in sorted(
        range(len(shards)),
        key=lambda slot: (shards[slot] not in range(n_shards), -weights[slot]),
    ):
        assign_slot(
            slot,
            (
                shards[slot]
                if shards[slot] in range(n_shards)
                else loads.index(min(loads))
            ),
        )

    mean_load = sum(loads) / n_shards
    while True:
        target = loads.index(min(loads))
        for source in sorted(range(n_shards), key=loads.__getitem__, reverse=True):
            gap = loads[source] - loads[target]
            # Only move slots smaller than the gap: each move then narrows it, which guarantees termination.
            if gap > tolerance * mean_load and (
                movable := [
                    slot for slot in shard_slots[source] if weights[slot] < 0.99 * gap
                ]
            ):
                ideal_weight = min(
                    gap / 2, loads[source] - mean_load, mean_load - loads[target]
                )
                slot = min(movable, key=lambda slot: abs(weights[slot] - ideal_weight))
                shard_slots[source].remove(slot)
                loads[source] -= weights[slot]
                assign_slot(slot, target)
                break
        else:
            slot_to_shard = {
                slot: shard for shard, slots in enumerate(shard_slots) for slot in slots
            }
            return tuple(slot_to_shard[slot] for slot in range(len(shards)))


def assign_shards(manifest_df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each row's ``virtual_slot``, ``shard`` and zero-based, contiguous ``position`` within the shard.

    Each shard is sorted by a hash of id and text, which spreads out duplicate texts. Null ids need no special
    handling; fully duplicated rows get consecutive positions.
    """
    assigned_df = (
        manifest_df.withColumn(
            "virtual_slot", slot_map.slot_of(col("text_hash"), col(DOC_ID))
        )
        .withColumns(
            {
                "shard": slot_map.shard_of(col("virtual_slot")),
                "_order": xxhash64(DOC_ID, "text_hash"),
            }
        )
        .withColumn("_block", shiftright("_order", 64 - _ORDER_BLOCK_BITS))
    )
    numbered_df = add_prefix_totals(
        assigned_df,
        SUM,
        {"position": lit(1)},
        within=["shard"],
        block="_block",
        order=["_order"],
    )
    return numbered_df.select(*manifest_df.columns, "virtual_slot", "shard", "position")


def write_shards(
    documents_df: DataFrame,
    slot_map: SlotMap,
    path: str,
    moved_since: SlotMap | None = None,
) -> None:
    """Write documents as Parquet partitioned by shard, with the original columns nested in the ``row`` struct.

    Reading a shard's files in filename order gives the row order of :func:`assign_shards`. If ``moved_since`` is set,
    only documents whose shard has changed since that map are written.
    """
    text_hash = xxhash64(TEXT)

    def get_shard(mapping: SlotMap) -> Column:
        return mapping.shard_of(mapping.slot_of(text_hash, col(DOC_ID)))

    if moved_since:
        documents_df = documents_df.filter(
            get_shard(slot_map) != get_shard(moved_since)
        )
    assigned_df = documents_df.select(
        get_shard(slot_map).alias("shard"),
        xxhash64(DOC_ID, text_hash).alias("order"),
        struct("*").alias(ROW),
    )
    assigned_df.orderBy("shard", "order").write.parquet(path, partitionBy="shard")
