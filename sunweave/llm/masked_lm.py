"""Scoring documents by masked pseudo-likelihood: how well each token is predicted from both of its sides.

Tokens are lower-case words and punctuation marks. They are counted over the whole corpus; each that reaches a minimum
count gets an id of its own, so the network grows with the corpus. The *rare* others share ids by their first bytes and
length. A shared id's probability is divided among its tokens by their counts, with a count of one kept for an unseen
token. Those counts stay in a table and are joined to the documents that are scored.

Every token of every document is trained on, hidden in the middle of its own window. The documents are dealt out to a
few waves, and within a wave to *learners*, which continue from the common weights in parallel tasks; then their weights
are averaged. The model depends on the rows and the seed, but not on their order or partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exp,
    explode,
    expr,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
    zeroifnull,
)

from sunweave.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    to_list_array,
    concat_ranges,
    get_bytes_and_offsets,
    reduce_segments,
    iter_text_slices,
)
from sunweave.llm.corpus import DOC_ID, TEXT, text_or_empty, limit_arrow_batch_size
from sunweave.llm.window_network import NetworkShape, WindowNetwork
from sunweave.llm.words import Words
from sunweave.operators.lookup import Lookup
from sunweave.schema import ROW_ID
from sunweave.storage import Workspace, checkpoint

_AVERAGED_AT_ONCE = 32
_MAX_AVERAGING_BYTES = 2**27


@dataclass(frozen=True)
class MaskedTrainingConfig:
    """The network's least shape, and how the learning is spread over tasks.

    ``min_count`` occurrences earn a token an id of its own; the default is about two for each weight of an id.
    """

    shape: NetworkShape = NetworkShape()
    waves: int = 4
    windows_per_learner: int = 1_000_000
    learning_rate: float = 0.02
    seed: int = 0
    min_count: int = 100


@dataclass(frozen=True)
class Vocabulary:
    """The hashes of the tokens with ids of their own, the number of ids, and per id the log of the count it divides."""

    frequent: pd.Index
    n_ids: int
    log_totals: np.ndarray

    def ids(self, words: Words) -> np.ndarray:
        """Each token's own or shared id."""
        own = self.frequent.get_indexer(words.hashes)
        return np.where(
            own >= 0, own, _rare_token_bucket_ids(_word_shape_hashes(words), self.n_ids)
        ).astype(np.min_scalar_type(self.n_ids))


@dataclass(frozen=True)
class MaskedModel:
    """A vocabulary, the network trained on its ids, and the ``log_count`` of each rare ``token`` that recurs."""

    vocabulary: Vocabulary
    network: WindowNetwork
    rare_counts: Lookup

    def token_log_probabilities(self, words: Words) -> np.ndarray:
        """The natural logarithm of every token's probability given its neighbours. Runs a job to find the counts."""
        logs, is_rare = _predict_log_probs(self.vocabulary, self.network, words)
        rare = words.hashes[is_rare].view(np.int64)
        table = self.rare_counts.table
        wanted = table.sparkSession.createDataFrame(
            pa.table({"token": np.unique(rare)})
        )
        known = (
            self.rare_counts.attach(wanted, "inner", keys_repeat=False)
            .toArrow()
            .to_pandas()
        )
        logs[is_rare] += (
            known.set_index("token")["log_count"]
            .reindex(rare, fill_value=0.0)
            .to_numpy()
        )
        return logs


def score_pseudo_likelihood(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Per row: id, ``n_tokens``, the sum ``pseudo_log_likelihood`` over all of them, and ``pseudo_perplexity``.

    A null or blank text has no tokens, a sum of 0 and a null perplexity. Null and repeated ids are passed on. Other
    columns are not read, and an empty table gives an empty one.
    """
    vocabulary = model.vocabulary
    network = model.network

    @arrow_udf("struct<n_tokens: long, predicted: double, rare: array<long>>")
    def sum_log_probabilities(texts: pa.Array) -> pa.Array:
        counts, sums, rare = [], [], []
        for rows in iter_text_slices(texts):
            words = Words.with_punctuation_apart(texts[rows])
            logs, is_rare = _predict_log_probs(vocabulary, network, words)
            counts.append(words.counts)
            sums.append(reduce_segments(np.add, logs, words.bounds))
            rare.append(
                to_list_array(
                    words.hashes[is_rare].view(np.int64),
                    counts_to_offsets(is_rare)[words.bounds],
                )
            )
        columns = [np.concatenate(counts), np.concatenate(sums), pa.concat_arrays(rare)]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "predicted", "rare"])

    limit_arrow_batch_size(documents.sparkSession)
    summed = documents.select(
        DOC_ID, sum_log_probabilities(text_or_empty()).alias("sums")
    ).select(DOC_ID, "sums.*")
    with Workspace(documents.sparkSession, "masked-lm") as workspace:
        summed = workspace.store(
            summed.withColumn(ROW_ID, monotonically_increasing_id())
        )
        counted = model.rare_counts.attach(
            summed.select(ROW_ID, explode("rare").alias("token")), "inner"
        )
        gains = Lookup(
            counted.groupBy(ROW_ID).agg(F.sum("log_count").alias("gain")), [ROW_ID]
        )
        total = (col("predicted") + zeroifnull("gain")).alias("pseudo_log_likelihood")
        scored = checkpoint(
            gains.attach(summed.drop("rare"), keys_repeat=False).select(
                DOC_ID, "n_tokens", total
            )
        )
    return scored.withColumn(
        "pseudo_perplexity", exp(-try_divide("pseudo_log_likelihood", "n_tokens"))
    )


def train_masked_model(
    documents: DataFrame, training: MaskedTrainingConfig = MaskedTrainingConfig()
) -> MaskedModel:
    """Train on all documents; a repeated row counts again but is learnt once. Without tokens, all ids are alike."""
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        text_or_empty().alias(TEXT),
        xxhash64(lit(training.seed), DOC_ID, TEXT).alias("draw"),
    )
    with Workspace(documents.sparkSession, "masked-lm") as workspace:
        tokens = workspace.store(_count_tokens(texts))
        shape = _expand_shape_for_vocabulary(
            tokens.where(col("count") >= training.min_count).count(), training.shape
        )
        vocabulary, counts, rare_counts = _build_vocabulary(tokens, shape)
        network = WindowNetwork.from_counts(shape, counts, training.seed)
        # With a window per weight, the copies that are averaged never outgrow the corpus.
        per_learner = max(training.windows_per_learner, len(network.weights))
        per_wave = math.ceil(counts.sum() / training.waves / per_learner)
        if per_wave:
            dealt = _encode_documents(texts, vocabulary).withColumn(
                "wave", pmod(F.hash("draw"), lit(training.waves))
            )
            encoded = workspace.store(dealt, partition_by="wave")
            for wave in range(training.waves):
                rate = training.learning_rate * (1 - wave / (training.waves + 1))
                network = _train_and_average(
                    network, encoded.where(col("wave") == wave), per_wave, rate
                )
    return MaskedModel(vocabulary, network, rare_counts)


def _predict_log_probs(
    vocabulary: Vocabulary, network: WindowNetwork, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Per token, its log-probability and whether it is rare, in which case the log of its count is still to add."""
    ids = vocabulary.ids(words)
    windows = network.shape.windows(ids, words.bounds)
    return network.log_probabilities(windows) - vocabulary.log_totals[
        ids
    ], ids >= _count_dedicated_ids(vocabulary.n_ids)


def _count_dedicated_ids(n_ids: int) -> int:
    return n_ids - n_ids // 4


def _expand_shape_for_vocabulary(n_tokens: int, shape: NetworkShape) -> NetworkShape:
    """``shape``, with enough subclasses for that many tokens to have ids of their own."""
    lacking = max(0, math.ceil(4 * n_tokens / 3) - shape.n_ids)
    return replace(
        shape,
        n_subclasses=shape.n_subclasses + math.ceil(lacking / (shape.n_classes - 1)),
    )


def _word_shape_hashes(words: Words) -> np.ndarray:
    """Sixteen bits drawn from each token's first two bytes and its rough length."""
    look = (
        words.heads & np.uint64(0xFFFF)
        | np.minimum((words.ends - words.starts) >> 2, 5).astype(np.uint64) << 16
    )
    return (look.astype(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(
        np.int32
    )


def _rare_token_bucket_ids(looks: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids of rare tokens with these looks, which lie in the last quarter."""
    return _count_dedicated_ids(n_ids) + (looks.astype(np.int64) * (n_ids // 4) >> 16)


def _count_tokens(texts: DataFrame) -> DataFrame:
    """The ``count`` of every distinct ``token`` of the corpus, with its ``look``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch[TEXT], 2**22):
                words = Words.with_punctuation_apart(batch[TEXT][rows])
                codes, tokens = pd.factorize(words.hashes.view(np.int64))
                looks = np.empty(len(tokens), np.int32)
                looks[codes] = _word_shape_hashes(words)
                yield pa.record_batch(
                    [tokens, looks, np.bincount(codes)], ["token", "look", "count"]
                )

    counted = texts.select(TEXT).mapInArrow(count, "token long, look int, count long")
    return counted.groupBy("token", "look").agg(F.sum("count").alias("count"))


def _build_vocabulary(
    tokens: DataFrame, shape: NetworkShape
) -> tuple[Vocabulary, np.ndarray, Lookup]:
    """The vocabulary, the count of each id, and those of the rare tokens. Spare ids go to the next most frequent."""
    frequent = (
        tokens.orderBy(desc("count"), "token")
        .limit(_count_dedicated_ids(shape.n_ids))
        .toArrow()
    )
    hashes = frequent["token"].to_numpy()
    own_counts = frequent["count"].to_numpy()
    rare = tokens
    if len(frequent):
        least, last = int(own_counts[-1]), int(hashes[-1])
        rare = tokens.where(
            (col("count") < least) | (col("count") == least) & (col("token") > last)
        )
    by_look = rare.groupBy("look").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(shape.n_ids, np.int64)
    np.add.at(
        counts,
        _rare_token_bucket_ids(by_look["look"].to_numpy(), shape.n_ids),
        by_look["count"].to_numpy(),
    )
    vocabulary = Vocabulary(
        pd.Index(hashes.view(np.uint64)), shape.n_ids, np.log1p(counts)
    )
    counts[: len(frequent)] = own_counts
    # The logarithm of a count of one adds nothing.
    log_counts = rare.where("count > 1").select(
        "token", log("count").alias("log_count")
    )
    return vocabulary, counts, Lookup(log_counts, ["token"])


def _encode_documents(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document, its ``draw`` and the ``ids`` of all its tokens."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch[TEXT]):
                words = Words.with_punctuation_apart(batch[TEXT][rows])
                draws = batch["draw"][rows]
                yield pa.record_batch(
                    [draws, to_binary_array(vocabulary.ids(words), words.bounds)],
                    ["draw", "ids"],
                )

    return texts.mapInArrow(encode, "draw long, ids binary")


def _train_and_average(
    network: WindowNetwork, encoded: DataFrame, n_learners: int, rate: float
) -> WindowNetwork:
    """Train a copy per learner and average the copies by their numbers of windows, in a tree of bounded groups."""
    shape = network.shape
    schema = "learner long, n_windows long, weights binary"

    def as_row(learner: int, n_windows: int, weights: np.ndarray) -> pa.Table:
        return pa.table(
            {
                "learner": [learner],
                "n_windows": [n_windows],
                "weights": [weights.tobytes()],
            }
        )

    def train(key: tuple[pa.Scalar], documents: pa.Table) -> pa.Table:
        data, byte_bounds = get_bytes_and_offsets(
            documents.sort_by("draw")["ids"].combine_chunks()
        )
        ids = data.view(np.min_scalar_type(shape.n_ids))
        own = shape.windows(ids, byte_bounds // ids.itemsize)
        return as_row(
            key[0].as_py(),
            len(own),
            network.trained(own, rate, seed=key[0].as_py()).weights,
        )

    def average(key: tuple[pa.Scalar], learners: pa.Table) -> pa.Table:
        learners = learners.sort_by("learner")
        sizes = learners["n_windows"].to_numpy()
        weights = (
            get_bytes_and_offsets(learners["weights"].combine_chunks())[0]
            .view(np.float32)
            .reshape(len(sizes), -1)
        )
        shares = (sizes + 1e-9) / (sizes + 1e-9).sum()
        return as_row(
            key[0].as_py(), int(sizes.sum()), shares.astype(np.float32) @ weights
        )

    dealt = encoded.select(
        pmod("draw", lit(n_learners)).cast("int").alias("learner"), "draw", "ids"
    )
    # Rows equal in id and text have the same draw and ids; one of them is enough, so no learner outgrows its task.
    learners = (
        dealt.repartitionById(n_learners, "learner")
        .distinct()
        .groupBy("learner")
        .applyInArrow(train, schema)
    )
    at_once = max(
        2, min(_AVERAGED_AT_ONCE, _MAX_AVERAGING_BYTES // network.weights.nbytes)
    )
    while n_learners > 1:
        teams = learners.withColumn("team", expr(f"learner div {at_once}")).groupBy(
            "team"
        )
        learners, n_learners = teams.applyInArrow(average, schema), math.ceil(
            n_learners / at_once
        )
    learnt = learners.collect()
    return (
        WindowNetwork(shape, np.frombuffer(learnt[0].weights, np.float32))
        if learnt
        else network
    )
