"""Dictionary encoding of correlated features as a single id per row.

Many features depend only on a row's site, hour or time, so adjacent features have few distinct value combinations, or
*patterns*. A bundle stores each pattern once, so rows can be aggregated by pattern before reading individual features.
Bundles are inferred from the data and are lossless; unbundled features still use one byte per row.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np

from sunweave.models.grid import N_LEVELS

_MIN_FEATURES = 5
_MIN_ROWS_PER_PATTERN = 8
_MAX_PATTERNS = 2**14


@dataclass(frozen=True)
class Bundle:
    """Dictionary-encoded ``features``: ``patterns`` is a feature-by-pattern matrix and ``numbers`` each row's pattern id.

    If ``numbers`` is None, every row is its own pattern.
    """

    features: Sequence[int]
    patterns: np.ndarray
    numbers: np.ndarray | None = None

    def translated(self, lookup_tables: Sequence[np.ndarray]) -> "Bundle":
        """Return a copy with every value mapped through its feature's 256-byte lookup table."""
        mapped_bytes = b"".join(
            codes.tobytes().translate(lookup_tables[idx])
            for idx, codes in zip(self.features, self.patterns)
        )
        return replace(
            self,
            patterns=np.frombuffer(mapped_bytes, np.uint8).reshape(self.patterns.shape),
        )


def bundle_features(feature_codes: np.ndarray) -> list[Bundle]:
    """Group the features of ``feature_codes``, a byte matrix of shape (n_features, n_rows), into bundles."""
    n_rows = feature_codes.shape[1]
    bundles = []
    unbundled = []
    start = 0
    while start < len(feature_codes):
        n_features, pattern_ids = _find_longest_bundle(feature_codes[start:])
        if n_features < _MIN_FEATURES:
            unbundled.append(start)
            start += 1
            continue
        example_rows = np.empty(int(pattern_ids.max()) + 1, np.intp)
        end = start + n_features
        example_rows[pattern_ids] = np.arange(n_rows)
        bundles.append(
            Bundle(
                list(range(start, end)),
                feature_codes[start:end].take(example_rows, axis=1),
                pattern_ids,
            )
        )
        start = end
    return (
        [*bundles, Bundle(unbundled, feature_codes[unbundled])]
        if unbundled
        else bundles
    )


def unbundle_features(
    bundles: Sequence[Bundle], features: Iterable[int] | None = None
) -> np.ndarray:
    """Decode the given ``features`` (all by default) into a byte matrix of shape (n_features, n_rows)."""
    by_feature = {
        idx: (codes, bundle.numbers)
        for bundle in bundles
        for idx, codes in zip(bundle.features, bundle.patterns)
    }
    selected = (
        by_feature[idx]
        for idx in (sorted(by_feature) if features is None else features)
    )
    return np.stack(
        [
            codes if pattern_ids is None else codes.take(pattern_ids)
            for codes, pattern_ids in selected
        ]
    )


def _find_longest_bundle(feature_codes: np.ndarray) -> tuple[int, np.ndarray]:
    """Return how many leading features fit within the pattern limit, and each row's pattern id."""
    max_patterns = min(feature_codes.shape[1] // _MIN_ROWS_PER_PATTERN, _MAX_PATTERNS)
    pattern_ids = np.zeros(feature_codes.shape[1], np.uint16)
    n_patterns = 1
    for n_features, codes in enumerate(feature_codes):
        composite_keys = pattern_ids.astype(np.intp) * N_LEVELS + codes
        is_seen = np.zeros(n_patterns * N_LEVELS, bool)
        is_seen[composite_keys] = True
        n_patterns = np.count_nonzero(is_seen)
        if n_patterns > max_patterns:
            return n_features, pattern_ids
        pattern_id_by_key = np.empty(len(is_seen), np.uint16)
        pattern_id_by_key[np.flatnonzero(is_seen)] = np.arange(n_patterns)
        pattern_ids = pattern_id_by_key.take(composite_keys)
    return len(feature_codes), pattern_ids
