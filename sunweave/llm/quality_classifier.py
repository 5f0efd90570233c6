"""Score document quality with two co-trained classifiers (after Blum and Mitchell).

The *content* view uses hashed words, hashed byte pairs and repetition rates. The *metadata* view has no lexical
features, only page properties: source, language, size, line layout and compression ratio. Both classifiers are first
fitted on the labelled documents. In each co-training round all unlabelled documents are scored, and those on which one
view is confident and the other is not become pseudo-labelled examples for the uncertain view. Held-out labels are used
to calibrate each view and to weight the two in the final score.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from sunweave.llm.arrays import (
    to_binary_array,
    to_byte_matrix,
    get_bytes_and_offsets,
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
from sunweave.llm.fitting import Logistic, sigmoid
from sunweave.llm.words import Words
from sunweave.storage import Workspace, checkpoint

_PAIR_BUCKETS = 509
_WORD_BUCKETS = 256
_TAG_BUCKETS = 128
_STEPS = 12
_VIEW_DIMENSIONS = {
    "content": _PAIR_BUCKETS + _WORD_BUCKETS + 2 * _STEPS,
    "metadata": _TAG_BUCKETS + 7 * _STEPS,
}
_OTHER_VIEW = {"content": "metadata", "metadata": "content"}


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings.

    Training uses at most ``max_labelled`` labelled documents, plus up to ``pseudo_labels`` more in each of
    ``exchanges`` rounds. A view is confident when its calibrated probability for either class is at least
    ``confidence``. Pseudo-labels have a sample weight of ``pseudo_weight`` relative to true labels. One in
    ``calibration_every`` labelled documents of each class is held out for calibration.
    """

    max_labelled: int = 10_000
    exchanges: int = 3
    pseudo_labels: int = 1_000
    confidence: float = 0.95
    pseudo_weight: float = 0.3
    calibration_every: int = 4
    penalty: float = 0.1


@dataclass(frozen=True)
class ViewClassifier:
    """One view's classifier with its calibration (Platt scaling)."""

    classifier: Logistic
    calibration: Logistic

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log-odds of good quality."""
        return self.calibration.log_odds(self.classifier.log_odds(features)[:, None])


@dataclass(frozen=True)
class QualityModel:
    """The two view classifiers, the regression that combines their log-odds, and the pseudo-label count per view."""

    views: dict[str, ViewClassifier]
    combination: Logistic
    n_taught: dict[str, int]

    def scores(self) -> Column:
        """Return a struct of ``score``, ``content_score`` and ``metadata_score`` for :func:`extract_views` output."""

        @arrow_udf(
            "struct<score: double, content_score: double, metadata_score: double>"
        )
        def score_views(content: pa.Array, metadata: pa.Array) -> pa.Array:
            log_odds = _predict_view_log_odds(
                self.views, {"content": content, "metadata": metadata}
            )
            scores = [self.combination.probability(log_odds), *sigmoid(log_odds).T]
            return pa.StructArray.from_arrays(
                scores, ["score", "content_score", "metadata_score"]
            )

        return score_views("content", "metadata")


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata_columns: Sequence[str] = ("source", "lang"),
    training: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return each row's id, ``score`` (the probability that ``labels.quality`` is 1), per-view scores and ``kept``.

    A row is kept if its score is at least 0.5. Null or blank texts score 0. Null is treated as an ordinary category in
    ``metadata_columns``; no columns other than these, id and text are read. Null labels are ignored, and conflicting
    labels resolve to good. Without labels, every non-blank text scores 0.5. Null and duplicate ids are passed through,
    and duplicate texts count as one training example.
    """
    with Workspace(documents.sparkSession, "quality") as workspace:
        views = workspace.store(extract_views(documents, metadata_columns))
        scored = views.select(
            DOC_ID,
            "is_blank",
            co_train(views, labels, training).scores().alias("scores"),
        )
        score = when(col("is_blank"), 0.0).otherwise(col("scores.score"))
        view_scores = "scores.content_score", "scores.metadata_score"
        return checkpoint(
            scored.select(
                DOC_ID, score.alias("score"), *view_scores, (score >= 0.5).alias("kept")
            )
        )


def extract_views(documents: DataFrame, metadata_columns: Sequence[str]) -> DataFrame:
    """Return each row's id, ``text_hash``, ``is_blank``, and 8-bit quantised ``content`` and ``metadata`` features."""
    limit_arrow_batch_size(documents.sparkSession)
    tags = (
        pmod(F.hash(lit(name), documents[name]), lit(_TAG_BUCKETS))
        for name in metadata_columns
    )
    texts = documents.select(
        DOC_ID,
        xxhash64(text_or_empty()).alias("text_hash"),
        (~text_or_empty().rlike(r"\S")).alias("is_blank"),
        text_or_empty().alias(TEXT),
        array(*tags).cast("array<int>").alias("tags"),
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch[TEXT]):
                sub_batch = batch[rows]
                words = Words.between_spaces(sub_batch[TEXT])
                text_bytes = get_bytes_and_offsets(sub_batch[TEXT])[0]
                yield (
                    sub_batch.drop_columns([TEXT, "tags"])
                    .append_column(
                        "content",
                        _quantise_features(
                            _extract_content_features(text_bytes, words)
                        ),
                    )
                    .append_column(
                        "metadata",
                        _quantise_features(
                            _extract_metadata_features(
                                text_bytes, words, sub_batch["tags"]
                            )
                        ),
                    )
                )

    output_template = texts.drop(TEXT, "tags").withColumns(
        {view: lit(None).cast("binary") for view in _VIEW_DIMENSIONS}
    )
    return texts.mapInArrow(extract_features, output_template.schema)


def co_train(
    views: DataFrame, labels: DataFrame, training: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Fit both views on the labels, then refit with pseudo-labels. Materialise ``views`` first, as it is read repeatedly."""
    label_lookup = sample_labels(labels, "quality", training.max_labelled)
    non_blank = views.filter("NOT is_blank")
    labelled = _sample_distinct_examples(
        label_lookup.attach(non_blank, "inner", keys_repeat=False),
        training.max_labelled,
    )
    unlabelled = label_lookup.attach(non_blank, "left_anti", keys_repeat=False)

    sorted_by_label = labelled.sort_by("label")
    is_holdout = np.arange(len(sorted_by_label)) % training.calibration_every == 1
    train_set = sorted_by_label.filter(~is_holdout)
    holdout_set = sorted_by_label.filter(is_holdout)
    pseudo_labelled = {view: train_set.slice(0, 0) for view in _VIEW_DIMENSIONS}
    model = _fit(train_set, pseudo_labelled, holdout_set, training)
    for round_index in range(training.exchanges):
        new_examples = _select_pseudo_labels(unlabelled, model, training, round_index)
        if not len(new_examples):
            break
        for view in _VIEW_DIMENSIONS:
            view_examples = new_examples.filter(
                new_examples["pupil"].to_numpy() == view
            ).select(train_set.column_names)
            pseudo_labelled[view] = pa.concat_tables(
                [pseudo_labelled[view], view_examples.cast(train_set.schema)]
            )
        model = _fit(train_set, pseudo_labelled, holdout_set, training)
    return model


def _sample_distinct_examples(df: DataFrame, limit: int, seed: int = 0) -> pa.Table:
    return bounded_sample(
        df.drop(DOC_ID, "is_blank"), "text_hash", limit, seed
    ).toArrow()


def _select_pseudo_labels(
    unlabelled: DataFrame,
    model: QualityModel,
    training: CoTrainingConfig,
    round_index: int,
) -> pa.Table:
    """Sample documents on which exactly one view is confident, with its predicted ``label`` and the other view as ``pupil``."""

    def is_confident(view: str) -> Column:
        return F.abs(col(f"scores.{view}_score") - 0.5) >= training.confidence - 0.5

    def build_pseudo_label(student: str, teacher: str) -> Column:
        label = (col(f"scores.{teacher}_score") > 0.5).cast("int")
        return when(
            is_confident(teacher) & ~is_confident(student),
            struct(lit(student).alias("pupil"), label.alias("label")),
        )

    pseudo_labels = array_compact(
        array(
            *(
                build_pseudo_label(student, teacher)
                for student, teacher in _OTHER_VIEW.items()
            )
        )
    )
    candidates = unlabelled.withColumn("scores", model.scores()).select(
        *unlabelled.columns, inline(pseudo_labels)
    )
    return _sample_distinct_examples(
        candidates, training.pseudo_labels, seed=round_index
    )


def _fit(
    train_set: pa.Table,
    pseudo_labelled: dict[str, pa.Table],
    holdout_set: pa.Table,
    training: CoTrainingConfig,
) -> QualityModel:
    y_true = holdout_set["label"].to_numpy()
    views = {}
    # Platt's smoothed targets keep a small, separable holdout set from making a view overconfident.
    targets = np.where(
        y_true == 1,
        (y_true.sum() + 1) / (y_true.sum() + 2),
        1 / (len(y_true) - y_true.sum() + 2),
    )
    for view, pseudo_examples in pseudo_labelled.items():
        examples = pa.concat_tables([train_set, pseudo_examples])
        sample_weights = np.repeat(
            [1.0, training.pseudo_weight], [len(train_set), len(pseudo_examples)]
        )
        classifier = Logistic.fit(
            _dequantise_features(examples, view),
            examples["label"].to_numpy(),
            training.penalty,
            sample_weights,
        )
        raw_log_odds = classifier.log_odds(_dequantise_features(holdout_set, view))[
            :, None
        ]
        views[view] = ViewClassifier(
            classifier, Logistic.fit(raw_log_odds, targets, training.penalty)
        )
    combination = Logistic.fit(
        _predict_view_log_odds(views, holdout_set), targets, penalty=1.0
    )
    return QualityModel(
        views,
        combination,
        {
            view: len(pseudo_examples)
            for view, pseudo_examples in pseudo_labelled.items()
        },
    )


def _predict_view_log_odds(
    views: dict[str, ViewClassifier], columns: pa.Table | dict[str, pa.Array]
) -> np.ndarray:
    return np.column_stack(
        [
            views[view].log_odds(_dequantise_features(columns, view))
            for view in _VIEW_DIMENSIONS
        ]
    )


def _quantise_features(features: np.ndarray) -> pa.Array:
    return to_binary_array(np.rint(255 * np.clip(features, 0, 1)).astype(np.uint8))


def _dequantise_features(
    columns: pa.Table | dict[str, pa.Array], view: str
) -> np.ndarray:
    return to_byte_matrix(columns[view], _VIEW_DIMENSIONS[view]) / np.float32(255)


def _sqrt_histograms(
    text_indices: np.ndarray, buckets: np.ndarray, n_texts: int, n_buckets: int
) -> np.ndarray:
    """Return the square root of each text's normalised bucket histogram."""
    counts = np.bincount(
        text_indices * n_buckets + buckets, minlength=n_texts * n_buckets
    ).reshape(n_texts, n_buckets)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _encode_piecewise_linear(values: np.ndarray, low: float, high: float) -> np.ndarray:
    """Encode each value as consecutive ramps from 0 to 1, so that a linear model can fit a non-linear response."""
    return np.clip(
        (values[:, None] - low) / (high - low) * _STEPS - np.arange(_STEPS), 0, 1
    )


def _extract_content_features(text_bytes: np.ndarray, words: Words) -> np.ndarray:
    n_texts = len(words.counts)
    n_bytes = np.diff(words.byte_bounds)
    previous_bytes = np.roll(text_bytes, 1).astype(np.uint16)
    previous_bytes[words.byte_bounds[:-1][n_bytes > 0]] = ord("\n")
    pair_buckets = (previous_bytes * np.uint16(131) + text_bytes) % np.uint16(
        _PAIR_BUCKETS
    )

    def compute_repetition_rate(shingle_size: int) -> np.ndarray:
        hashes, offsets = words.shingles(shingle_size)
        text_indices = np.repeat(np.arange(n_texts, dtype=np.uint64), np.diff(offsets))
        sorted_keys = np.sort(text_indices << np.uint64(40) | hashes >> np.uint64(24))
        repeat_text_indices = (
            sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> np.uint64(40)
        ).astype(np.int64)
        return np.bincount(repeat_text_indices, minlength=n_texts) / np.maximum(
            np.diff(offsets), 1
        )

    return np.hstack(
        [
            _sqrt_histograms(
                np.repeat(np.arange(n_texts), n_bytes),
                pair_buckets,
                n_texts,
                _PAIR_BUCKETS,
            ),
            _sqrt_histograms(
                words.owners(),
                (words.hashes % _WORD_BUCKETS).astype(np.int64),
                n_texts,
                _WORD_BUCKETS,
            ),
            _encode_piecewise_linear(compute_repetition_rate(1), 0, 1) / 4,
            _encode_piecewise_linear(compute_repetition_rate(3), 0, 1) / 4,
        ]
    )


def _extract_metadata_features(
    text_bytes: np.ndarray, words: Words, tags: pa.Array
) -> np.ndarray:
    n_texts = len(words.counts)
    byte_offsets = words.byte_bounds
    n_bytes = np.maximum(np.diff(byte_offsets), 1)
    tag_features = np.zeros((n_texts, _TAG_BUCKETS))
    tag_features[tags.value_parent_indices().to_numpy(), tags.flatten().to_numpy()] = 1

    line_ends = np.union1d(np.flatnonzero(text_bytes == ord("\n")), byte_offsets)
    line_offsets = np.searchsorted(line_ends, byte_offsets)
    n_lines = np.maximum(np.diff(line_offsets), 1)
    is_sentence_end = np.isin(text_bytes[line_ends[1:] - 1], list(b'.?"')).astype(
        np.int64
    )
    compressed_sizes = np.array(
        [
            len(zlib.compress(text_bytes[start:end], 1))
            for start, end in zip(byte_offsets[:-1], byte_offsets[1:])
        ]
    )
    layout_features = [
        _encode_piecewise_linear(np.log2(n_bytes), 4, 18),
        _encode_piecewise_linear(np.log2(n_lines), 0, 10),
        _encode_piecewise_linear(np.log2(n_bytes / n_lines), 3, 15),
        _encode_piecewise_linear(
            np.log2(1 + reduce_segments(np.maximum, np.diff(line_ends), line_offsets)),
            3,
            15,
        ),
        _encode_piecewise_linear(n_bytes / np.maximum(words.counts, 1), 3, 12),
        _encode_piecewise_linear(
            reduce_segments(np.add, is_sentence_end, line_offsets) / n_lines, 0, 1
        ),
        _encode_piecewise_linear(compressed_sizes / n_bytes, 0, 1),
    ]
    return np.hstack([tag_features / 4, *(encoded / 2 for encoded in layout_features)])
