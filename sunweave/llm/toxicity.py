"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on token labels (:func:`fit_span_tagger`). When only document labels are available,
:func:`train_toxicity_model` first derives weak token labels. *Cues* are words and prefixes that are significantly
overrepresented in toxic documents; a token is labelled toxic if it matches a cue and its document is toxic. A logistic
calibrator then maps the CRF marginals to a document score. Scores depend only on the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    log,
    xxhash64,
    zeroifnull,
)

from sunweave.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    splitmix64,
    concat_ranges,
    reduce_segments,
    iter_text_slices,
)
from sunweave.llm.corpus import (
    DOC_ID,
    TEXT,
    bounded_sample,
    sample_labels,
    text_or_empty,
    limit_arrow_batch_size,
)
from sunweave.llm.crf import ChainModel
from sunweave.llm.fitting import Logistic
from sunweave.llm.words import Words
from sunweave.storage import Workspace

THRESHOLD = 0.3

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_PREFIX_BYTES = (4, 5, 6, 7)
_SNIPPET_TOKENS = 16
_NEGATIVE_DOWNSAMPLING_FACTOR = 64


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training sample limits and cue selection thresholds.

    Training uses at most ``max_documents`` labelled documents, and the CRF is fit on at most ``max_snippets`` snippets
    from them. A cue must occur at least ``min_cue_count`` times, with at least ``min_cue_share`` of those in toxic
    documents, and be significant at false discovery rate ``false_cue_rate``. The top ``max_cues`` cues are used.
    """

    max_documents: int = 30_000
    max_snippets: int = 20_000
    max_cues: int = 100_000
    min_cue_count: int = 3
    min_cue_share: float = 0.7
    false_cue_rate: float = 0.1
    penalty: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and a logistic calibrator that scores a text from its max marginal and sum of squared marginals."""

    tagger: ChainModel
    curve: Logistic

    def assess(self, text: Column) -> Column:
        """Return a struct of the text's ``score`` and toxic ``spans``, as ``[start, end)`` code point offsets."""

        @arrow_udf(f"struct<score: double, spans: {_SPANS_TYPE}>")
        def assess_toxicity(texts: pa.Array) -> pa.Array:
            features, spans = _tag_texts(self.tagger, texts)
            return pa.StructArray.from_arrays(
                [self.curve.probability(features), spans], ["score", "spans"]
            )

        return assess_toxicity(text)


def score_toxicity(documents_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's id, ``score`` in [0, 1], and ``spans`` of tokens with a toxic probability of at least 0.5.

    Texts are not truncated. Null text is treated as empty and gets no spans and the baseline score. Null and duplicate
    ids are passed through. Only the id and text columns are read, and empty input produces empty output.
    """
    limit_arrow_batch_size(documents_df.sparkSession)
    return documents_df.select(
        DOC_ID, model.assess(text_or_empty()).alias("found")
    ).select(DOC_ID, "found.*")


def drop_toxic(
    documents_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    limit_arrow_batch_size(documents_df.sparkSession)
    return documents_df.where(model.assess(text_or_empty())["score"] < threshold)


def train_toxicity_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents that have a value in the ``toxic`` column of ``labels_df``.

    Null labels are ignored and conflicting labels resolve to toxic. With no toxic examples, all scores are near 0.
    """
    limit_arrow_batch_size(documents_df.sparkSession)
    texts_df = documents_df.select(DOC_ID, text_or_empty().alias(TEXT))
    labelled_df = sample_labels(labels_df, "toxic", config.max_documents).attach(
        texts_df, "inner", keys_repeat=False
    )
    with Workspace(documents_df.sparkSession, "toxicity") as workspace:
        examples_df = workspace.store(_deduplicate_by_minhash(labelled_df))
        cues = _select_cue_features(
            workspace.store(_count_features(examples_df, config.min_cue_count)), config
        )
        tagger = fit_span_tagger(
            workspace.store(_label_snippets(examples_df, cues)), config
        )
        return ToxicityModel(
            tagger, _fit_calibrator(tagger, examples_df, config.max_documents)
        )


def fit_span_tagger(
    snippets_df: DataFrame, config: ToxicityTrainingConfig = ToxicityTrainingConfig()
) -> ChainModel:
    """Fit the CRF on snippets with ``spans`` and ``weight`` columns. Tokens that start inside a span are toxic."""
    sample_df = bounded_sample(
        snippets_df.withColumn("_key", xxhash64(TEXT, "spans")),
        "_key",
        config.max_snippets,
    )
    table = sample_df.select(TEXT, "spans", "weight").toArrow()
    words = Words.with_punctuation_apart(table[TEXT].combine_chunks())
    text_indices = words.owners()
    spans = table["spans"].combine_chunks()
    # Pack the text index and character offset of each token and span boundary into a single sort key.
    token_keys = text_indices << 32 | words.characters_before(
        words.starts, text_indices
    )
    span_key_prefixes = pc.list_parent_indices(spans).to_numpy() << 32
    n_started, n_ended = (
        np.searchsorted(
            np.sort(span_key_prefixes | spans.flatten().field(boundary).to_numpy()),
            token_keys,
            side="right",
        )
        for boundary in ("start", "end")
    )
    return ChainModel.fit(
        _extract_token_features(words),
        n_started > n_ended,
        words.bounds,
        table["weight"].to_numpy(),
        config.penalty,
    )


def _extract_token_features(words: Words) -> np.ndarray:
    """Return each token's feature keys: its word hash and its prefixes, each packed as length and bytes."""
    leading_bytes = words.heads.view(np.int64)
    return np.stack(
        [
            words.hashes.view(np.int64),
            *(leading_bytes & (256**n - 1) | n << 56 for n in _PREFIX_BYTES),
        ]
    )


def _extract_spans(words: Words, token_mask: np.ndarray) -> pa.Array:
    """Merge consecutive tokens selected by ``token_mask`` into a list of spans for each text."""
    token_indices = np.flatnonzero(token_mask)
    text_indices = np.searchsorted(words.bounds, token_indices, side="right") - 1
    is_span_start = (np.diff(token_indices, prepend=-2) > 1) | (
        np.diff(text_indices, prepend=-1) > 0
    )
    is_span_end = np.roll(is_span_start, -1)
    starts = words.characters_before(
        words.starts[token_indices[is_span_start]], text_indices[is_span_start]
    )
    ends = words.characters_before(
        words.ends[token_indices[is_span_end]], text_indices[is_span_start]
    )
    offsets = counts_to_offsets(
        np.bincount(text_indices[is_span_start], minlength=len(words.counts))
    )
    return to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
    )


def _tag_texts(tagger: ChainModel, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each text's calibrator features and spans. Squaring stops small marginals adding up in long texts."""
    features, spans = [], []
    for rows in iter_text_slices(texts):
        words = Words.with_punctuation_apart(texts[rows])
        marginals = tagger.marginals(_extract_token_features(words), words.bounds)
        max_marginals = reduce_segments(np.maximum, marginals, words.bounds)
        features.append(
            np.column_stack(
                [
                    max_marginals,
                    np.log1p(reduce_segments(np.add, marginals**2, words.bounds)),
                ]
            )
        )
        spans.append(_extract_spans(words, marginals >= 0.5))
    return np.concatenate(features), pa.concat_arrays(spans)


def _deduplicate_by_minhash(labelled_df: DataFrame) -> DataFrame:
    """Keep one text per label and MinHash, so ordinary words in a heavily duplicated toxic text do not become cues."""

    @arrow_udf("long")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        shingle_batches = (
            Words.between_spaces(texts[rows]).shingles(3)
            for rows in iter_text_slices(texts)
        )
        return pa.array(
            np.concatenate(
                [reduce_segments(np.minimum, *batch) for batch in shingle_batches]
            ).view(np.int64)
        )

    n_partitions = labelled_df.sparkSession.sparkContext.defaultParallelism
    minhash_groups = labelled_df.select(
        "label", TEXT, compute_minhash(TEXT).alias("family")
    ).groupBy("label", "family")
    return minhash_groups.agg(F.min(TEXT).alias(TEXT)).repartition(
        n_partitions, "family"
    )


def _count_features(examples_df: DataFrame, min_count: int) -> DataFrame:
    """Count distinct (text, word) pairs per ``feature``, overall (``n``) and in toxic texts (``n_toxic``).

    The row with a null feature holds the totals over all pairs.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch[TEXT], 2**22):
                words = Words.with_punctuation_apart(batch[TEXT][rows])
                text_indices = words.owners()
                _, pair_indices = np.unique(
                    words.hashes + text_indices.astype(np.uint64), return_index=True
                )
                hashes, first_indices, word_ids = np.unique(
                    words.hashes[pair_indices], return_index=True, return_inverse=True
                )
                n_toxic = np.bincount(
                    word_ids,
                    batch["label"].to_numpy()[rows][text_indices[pair_indices]],
                ).astype(np.int64)
                keys = hashes.view(np.int64), words.heads[
                    pair_indices[first_indices]
                ].view(np.int64)
                yield pa.record_batch(
                    [*keys, np.bincount(word_ids), n_toxic],
                    ["word", "head", "n", "n_toxic"],
                )

    totals = F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
    prefix_keys = (
        col("head").bitwiseAND(256**n - 1).bitwiseOR(n << 56) for n in _PREFIX_BYTES
    )
    return (
        examples_df.mapInArrow(
            count_words, "word long, head long, n long, n_toxic long"
        )
        .groupBy("word", "head")
        .agg(*totals)
        .select(
            "n",
            "n_toxic",
            explode(array("word", *prefix_keys, lit(None))).alias("feature"),
        )
        .groupBy("feature")
        .agg(*totals)
        .where(col("n") >= min_count)
    )


def _select_cue_features(
    counts_df: DataFrame, config: ToxicityTrainingConfig
) -> pd.Index:
    """Select cues with the Benjamini-Hochberg procedure, using the Chernoff bound on the binomial tail as p-value."""
    totals = counts_df.where("feature IS NULL").first()
    if totals is None or not 0 < totals.n_toxic < totals.n:
        return pd.Index([], np.int64)
    base_rate = totals.n_toxic / totals.n
    toxic_rate = col("n_toxic") / col("n")
    n_clean = col("n") - col("n_toxic")
    neg_log_p = col("n_toxic") * log(toxic_rate / base_rate) + zeroifnull(
        n_clean * log((1 - toxic_rate) / (1 - base_rate))
    )
    top_features = (
        counts_df.where(
            col("feature").isNotNull()
            & (toxic_rate >= config.min_cue_share)
            & (toxic_rate > base_rate)
        )
        .select("feature", neg_log_p.alias("surprise"))
        .orderBy(desc("surprise"), "feature")
        .limit(config.max_cues)
        .toArrow()
    )
    p_thresholds = (
        config.false_cue_rate * np.arange(1, len(top_features) + 1) / counts_df.count()
    )
    n_cues = (
        np.flatnonzero(
            np.exp(-top_features["surprise"].to_numpy()) <= p_thresholds
        ).max(initial=-1)
        + 1
    )
    return pd.Index(top_features["feature"].to_numpy()[:n_cues], np.int64)


def _label_snippets(examples_df: DataFrame, cues: pd.Index) -> DataFrame:
    """Split texts into span-labelled snippets, keeping all that contain a cue and a reweighted sample of the rest."""

    def has_cue(words: Words) -> np.ndarray:
        return np.any(
            [
                cues.get_indexer(feature_keys) >= 0
                for feature_keys in _extract_token_features(words)
            ],
            axis=0,
        )

    def extract_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch[TEXT]):
                words = Words.with_punctuation_apart(batch[TEXT][rows])
                offsets = np.append(
                    np.flatnonzero(
                        concat_ranges(0, words.counts) % _SNIPPET_TOKENS == 0
                    ),
                    words.bounds[-1],
                )
                contains_cue = reduce_segments(np.logical_or, has_cue(words), offsets)
                is_sampled = (
                    splitmix64(reduce_segments(np.add, words.hashes, offsets))
                    % _NEGATIVE_DOWNSAMPLING_FACTOR
                    == 0
                )
                starts = offsets[:-1][contains_cue | is_sampled]
                ends = offsets[1:][contains_cue | is_sampled]
                byte_ranges = zip(words.starts[starts], words.ends[ends - 1])
                texts = pa.array(
                    [words.data[start:end] for start, end in byte_ranges], pa.string()
                )
                is_toxic = batch["label"].to_numpy()[rows][words.owners()[starts]] == 1
                snippet_words = Words.with_punctuation_apart(texts)
                spans = _extract_spans(
                    snippet_words,
                    has_cue(snippet_words) & is_toxic[snippet_words.owners()],
                )
                weights = np.where(
                    contains_cue[contains_cue | is_sampled],
                    1.0,
                    _NEGATIVE_DOWNSAMPLING_FACTOR,
                )
                yield pa.record_batch(
                    [texts, spans, weights], [TEXT, "spans", "weight"]
                )

    return examples_df.mapInArrow(
        extract_snippets, f"{TEXT} string, spans {_SPANS_TYPE}, weight double"
    )


def _fit_calibrator(
    tagger: ChainModel, examples_df: DataFrame, max_examples: int
) -> Logistic:
    @arrow_udf("array<double>")
    def compute_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _tag_texts(tagger, texts)[0].ravel(), 2 * np.arange(len(texts) + 1)
        )

    features_df = examples_df.select(
        "label", compute_features(TEXT).alias("evidence"), "family"
    )
    table = (
        features_df.orderBy(xxhash64("family", "evidence"), "label")
        .limit(max_examples)
        .toArrow()
    )
    labels = table["label"].to_numpy()
    if not labels.any():
        return Logistic(np.zeros(2), -10.0)
    return Logistic.fit(
        pc.list_flatten(table["evidence"]).to_numpy().reshape(-1, 2),
        labels,
        penalty=0.1,
    )
