"""Near-duplicate clustering with b-bit MinHash signatures and a multi-index Hamming join.

1. Each text is converted to a set of word shingles. Documents with identical sets are collapsed into one *node*.
2. A node's signature has one byte per MinHash. The similarity threshold determines a Hamming *radius*: the number of
   differing bytes that a pair at the threshold exceeds with a probability of at most ``max_miss``.
3. Signatures are split into chunks. By the pigeonhole principle, two signatures within the radius differ in at most
   one byte of some chunk. Masking each segment of the chunk in turn therefore gives them a shared index key.
   Only distinct chunks are indexed, so large numbers of near-duplicates add little cost.
4. Among nodes that share a key, those within the radius are connected into *neighbourhoods*. Every pair within the
   radius is guaranteed to share a neighbourhood.
5. Within a neighbourhood, candidate pairs within the radius are verified against their full shingle sets.

Steps 4 and 5 avoid materialising pairs and split large groups; see :mod:`sunweave.llm.linking`.

Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than the shingle size has one
shingle. A null or blank text has no shingles and matches nothing. Null ids sort last. Rows with the same id but
different text are treated as separate documents. Empty input produces empty output.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from sunweave.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    splitmix64,
    concat_ranges,
    reduce_segments,
    iter_text_slices,
)
from sunweave.llm.components import relabel
from sunweave.llm.corpus import (
    DOC_ID,
    DOCUMENT,
    ROW,
    TEXT,
    document_key,
    limit_arrow_batch_size,
    join_document_results,
)
from sunweave.llm.linking import PairPredicate, find_components_within_groups
from sunweave.llm.words import Words
from sunweave.operators.lookup import Lookup
from sunweave.session import compute_task_count
from sunweave.storage import Workspace, checkpoint

_CHUNK_KEYS = ("chunk_no", "chunk")


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. Documents match if their shingle Jaccard similarity is at least ``percent``%.

    Each task compares at most two cells, each holding about ``cell_nodes`` nodes and ``cell_shingles`` shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    max_miss: float = 1e-4
    n_chunks: int = 32
    cell_nodes: int = 512
    cell_shingles: int = 1_000_000

    @property
    def radius(self) -> int:
        """The largest Hamming distance, in bytes, that guarantees some chunk differs in at most one byte."""
        return 2 * self.n_chunks - 1

    def miss_probability(self, chunk_bytes: int) -> float:
        """Return the false-negative rate for a pair exactly at the threshold. It is far lower for more similar pairs."""
        n_bytes = self.n_chunks * chunk_bytes
        p = (1 - self.percent / 100) * 255 / 256
        return sum(
            math.comb(n_bytes, k) * p**k * (1 - p) ** (n_bytes - k)
            for k in range(self.radius + 1, n_bytes + 1)
        )

    def chunk_bytes(self) -> int:
        """Return the largest (most selective) chunk size that satisfies ``max_miss`` and fits in a long."""
        for n_bytes in range(8, 1, -1):
            if self.miss_probability(n_bytes) <= self.max_miss:
                return n_bytes
        raise ValueError(
            f"{self.n_chunks} chunks cannot find pairs of {self.percent} % similarity that reliably"
        )


def find_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is the row's own
    id. Duplicate rows get identical results. Only the id and text columns are read.
    """
    return _assign_duplicate_clusters(documents, config).select(
        f"{DOCUMENT}.{DOC_ID}",
        "n_shingles",
        col(f"first.{DOC_ID}").alias("component_id"),
        col(f"first.{DOC_ID}").eqNullSafe(col(f"{DOCUMENT}.{DOC_ID}")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with all its columns. Ties on id and text are broken arbitrarily."""
    row_counts = (
        _assign_duplicate_clusters(documents, config).groupBy(DOCUMENT, "first").count()
    )
    is_representative = col(DOCUMENT) == col("first")
    is_duplicated = col("count") > 1
    unique_rows = join_document_results(
        documents,
        row_counts.filter(~is_representative | is_duplicated).select(DOCUMENT),
        "left_anti",
    )
    duplicated_rows = join_document_results(
        documents,
        row_counts.filter(is_representative & is_duplicated).select(DOCUMENT),
        "left_semi",
    )
    return unique_rows.unionByName(duplicated_rows.dropDuplicates([DOCUMENT])).select(
        f"{ROW}.*"
    )


def _assign_duplicate_clusters(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``DOCUMENT``, ``n_shingles`` and the cluster representative (``first``) for each row."""
    texts = documents.select(document_key(), col(TEXT).cast("string"))
    with Workspace(documents.sparkSession, "near-duplicates") as workspace:
        sketches = workspace.store(compute_minhash_sketches(texts, config))
        nodes = workspace.store(
            sketches.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(F.min(struct(DOCUMENT, "n_shingles", "signature")).alias("example"))
            .select(
                "fingerprint", "example.*", monotonically_increasing_id().alias("node")
            )
        )
        neighbourhoods = find_hamming_neighbourhoods(
            nodes.select("node", "signature"), config, workspace
        )
        components = _verify_candidates(neighbourhoods, nodes, texts, config, workspace)

        labelled = relabel(
            nodes.select("fingerprint", DOCUMENT, "node"), "node", components
        )
        representatives = labelled.groupBy("node").agg(F.min(DOCUMENT).alias("first"))
        by_fingerprint = (
            Lookup(representatives, ["node"])
            .attach(labelled)
            .select("fingerprint", "first")
        )
        clusters = Lookup(by_fingerprint, ["fingerprint"]).attach(
            sketches.drop("signature")
        )
        return checkpoint(
            clusters.select(
                DOCUMENT, "n_shingles", coalesce("first", DOCUMENT).alias("first")
            )
        )


def compute_minhash_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace the text with ``n_shingles``, a 128-bit ``fingerprint`` of the shingle set, and a chunked ``signature``."""
    limit_arrow_batch_size(texts.sparkSession)
    chunk_bytes = config.chunk_bytes()
    n_chunks = config.n_chunks

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch[TEXT]):
                shingle_sets = _hash_shingles(batch[TEXT][rows], config.shingle_words)
                chunks = _compute_signatures(shingle_sets, n_chunks, chunk_bytes)
                yield (
                    batch[rows]
                    .drop_columns([TEXT])
                    .append_column(
                        "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
                    )
                    .append_column(
                        "fingerprint",
                        pa.array(
                            map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                        ),
                    )
                    .append_column(
                        "signature",
                        to_list_array(
                            chunks, n_chunks * np.arange(len(shingle_sets) + 1)
                        ),
                    )
                )

    sketch_columns = {
        "n_shingles": "long",
        "fingerprint": "binary",
        "signature": "array<long>",
    }
    output_template = texts.drop(TEXT).withColumns(
        {name: lit(None).cast(dtype) for name, dtype in sketch_columns.items()}
    )
    return texts.mapInArrow(sketch_batches, output_template.schema)


def _hash_shingles(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    shingle_sets = []
    for rows in iter_text_slices(texts):
        hashes, offsets = Words.between_spaces(texts[rows]).shingles(shingle_size)
        for start, end in zip(offsets[:-1], offsets[1:]):
            sorted_hashes = np.sort(hashes[start:end])
            shingle_sets.append(
                np.concatenate(
                    [
                        sorted_hashes[:1],
                        sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                    ]
                )
            )
    return shingle_sets


def _compute_signatures(
    shingle_sets: list[np.ndarray], n_chunks: int, chunk_bytes: int
) -> np.ndarray:
    """Return all signature chunks as a flat array. Each byte is a hash of a set's minimum under one permutation."""
    elements = np.concatenate(shingle_sets).astype(np.uint32) | np.uint32(1)
    offsets = counts_to_offsets([len(shingles) for shingles in shingle_sets])
    non_empty = np.diff(offsets) > 0
    multipliers = splitmix64(
        np.arange(1, n_chunks * chunk_bytes + 1, dtype=np.uint64)
    ).astype(np.uint32) | np.uint32(1)
    starts = offsets[:-1][non_empty]
    permuted = np.empty_like(elements)
    minhashes = np.stack(
        [
            np.minimum.reduceat(np.multiply(elements, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ],
        1,
    )
    signatures = np.zeros((len(shingle_sets), n_chunks, 8), np.uint8)
    signatures[non_empty, :, :chunk_bytes] = splitmix64(
        minhashes.astype(np.uint64)
    ).reshape(-1, n_chunks, chunk_bytes)
    return signatures.view("<i8").ravel()


def _index_keys(config: SimilarityConfig) -> Column:
    """Return a chunk's index keys, one per masked segment. A segment is a quarter of the chunk or a single byte."""
    chunk_bytes = config.chunk_bytes()
    segment_bytes = max(1, chunk_bytes // 4)
    segment_masks = np.array(
        [
            (256**segment_bytes - 1) << 8 * offset
            for offset in range(0, chunk_bytes, segment_bytes)
        ],
        np.uint64,
    )
    masks = (~segment_masks).astype(np.int64).tolist()
    return array(
        *(
            xxhash64("chunk_no", lit(mask), col("chunk").bitwiseAND(mask))
            for mask in masks
        )
    )


def _build_index_groups(
    signatures: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return each ``node``'s ``groups`` and ``centrality`` (a count of equal chunks). Nodes sharing a key share a group.

    A key's group id is the smallest node with that key, so the many keys that similar nodes share collapse into a few
    groups. There are no hot keys, because distinct chunks with the same key can differ only in its masked segment.
    """
    chunks = signatures.select("node", posexplode("signature").alias(*_CHUNK_KEYS))
    distinct_chunks = workspace.store(
        chunks.groupBy(*_CHUNK_KEYS).agg(
            count("*").alias("size"), F.min("node").alias("least")
        )
    )
    n_tasks = compute_task_count(
        signatures.sparkSession,
        distinct_chunks.count(),
        least_rows=30_000,
        most_rows=300_000,
    )
    key = explode(_index_keys(config)).alias("key")
    shared_keys = (
        distinct_chunks.repartition(n_tasks, *_CHUNK_KEYS)
        .select(key)
        .groupBy("key")
        .count()
        .filter("count > 1")
    )
    groups = (
        Lookup(shared_keys.select("key"), ["key"])
        .attach(distinct_chunks.select("*", key), "left_semi", keys_repeat=False)
        .withColumn("group", F.min("least").over(Window.partitionBy("key")))
        .unionByName(distinct_chunks.filter("size > 1"), allowMissingColumns=True)
        .groupBy(*_CHUNK_KEYS, "size", "least")
        .agg(
            when(count("group") > 0, collect_set("group"))
            .otherwise(array("least"))
            .alias("groups")
        )
    )
    return (
        Lookup(groups.drop("least"), _CHUNK_KEYS)
        .attach(chunks, "inner")
        .groupBy("node")
        .agg(
            array_distinct(flatten(collect_set("groups"))).alias("groups"),
            F.sum("size").alias("centrality"),
        )
    )


def find_hamming_neighbourhoods(
    signatures: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return ``node``, ``group`` and ``centrality`` such that any two signatures within the radius share a group.

    The groups are the connected components of the graph of such pairs. A large, sparse component, such as a long chain
    of edits, would be expensive to compare as a whole, so its nodes are grouped by their index keys instead.
    """
    index_groups = workspace.store(_build_index_groups(signatures, config, workspace))
    member_columns = ("node", explode("groups").alias("group"), "centrality")
    members = workspace.store(
        index_groups.select(*member_columns, lit(1 / config.cell_nodes).alias("load"))
    )
    radius = config.radius
    components = find_components_within_groups(
        members,
        signatures,
        lambda tile: _make_hamming_predicate(tile, radius),
        workspace,
    )

    component_nodes = components.join(index_groups, "node")
    cost_by_keys = avg(col("centrality") + config.cell_nodes * size("groups"))
    sparse_flags = component_nodes.groupBy("component").agg(
        (cost_by_keys < count("*")).alias("sprawls")
    )
    flagged_nodes = Lookup(sparse_flags.filter("sprawls"), ["component"]).attach(
        component_nodes
    )
    groups = when(col("sprawls"), col("groups")).otherwise(array("component"))
    return flagged_nodes.withColumn("groups", groups).select(*member_columns)


def _make_hamming_predicate(tile: pa.RecordBatch, radius: int) -> PairPredicate:
    signatures = (
        tile["signature"].flatten().to_numpy().view(np.uint8).reshape(len(tile), -1)
    )

    def is_within_radius(query: int, candidates: np.ndarray) -> np.ndarray:
        mismatches = (signatures[candidates] != signatures[query]).view(np.uint64)
        return np.bitwise_count(mismatches).sum(axis=1, dtype=np.uint16) <= radius

    return is_within_radius


def _verify_candidates(
    neighbourhoods: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the connected components of the verified pairs. Only texts of nodes in a neighbourhood are shuffled."""
    load = greatest(
        lit(1 / config.cell_nodes), col("n_shingles") / config.cell_shingles
    )
    loads = nodes.select("node", least(load, lit(0.5)).alias("load"))
    members = workspace.store(neighbourhoods.join(loads, "node"))
    candidates = nodes.join(members.select("node").distinct(), "node")
    candidate_texts = Lookup(candidates.select(DOCUMENT, "node"), [DOCUMENT]).attach(
        texts, "inner", keys_repeat=False
    )
    payloads = (
        candidate_texts.select("node", TEXT)
        .dropDuplicates(["node"])
        .join(nodes.select("node", "signature"), "node")
    )
    return find_components_within_groups(
        members,
        workspace.store(payloads),
        lambda tile: _make_jaccard_predicate(tile, config),
        workspace,
    )


def _make_jaccard_predicate(
    tile: pa.RecordBatch, config: SimilarityConfig
) -> PairPredicate:
    is_within_radius = _make_hamming_predicate(tile, config.radius)
    shingle_sets = _hash_shingles(tile[TEXT], config.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = counts_to_offsets(sizes)
    distinct_shingles, codes = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    in_query = np.zeros(len(distinct_shingles), np.int32)

    def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        is_match = is_within_radius(query, candidates)
        if len(neighbours := candidates[is_match]):
            query_codes = codes[offsets[query] : offsets[query + 1]]
            in_query[query_codes] = 1
            neighbour_codes = codes[
                concat_ranges(offsets[neighbours], sizes[neighbours])
            ]
            n_shared = reduce_segments(
                np.add, in_query[neighbour_codes], counts_to_offsets(sizes[neighbours])
            )
            in_query[query_codes] = 0
            is_match[is_match] = 100 * n_shared.astype(np.int64) >= config.percent * (
                len(query_codes) + sizes[neighbours] - n_shared
            )
        return is_match

    return is_similar
