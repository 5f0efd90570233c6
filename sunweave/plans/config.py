"""Configuration for a forecast run."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

import yaml

from sunweave.functions.solar import FLEET_LATITUDE, FLEET_LONGITUDE
from sunweave.models.settings import (
    DEFAULT_SIZE,
    SIZE_PRESETS,
    BoostingConfig,
    get_boosting_config,
)
from sunweave.operators.blending import FAMILIES
from sunweave.operators.engineering import FILL_SCOPES
from sunweave.operators.holdout import DEFAULT_RATIO, DEFAULT_SEED
from sunweave.operators.kmeans import DEFAULT_N_CLUSTERS
from sunweave.operators.submission import COLUMN_RULES
from sunweave.plans.split import SPLIT_FORMATS

_ALLOWED_VALUES = {
    "split_format": SPLIT_FORMATS,
    "validation_means": ("raw", "filled"),
    "fill_scope": FILL_SCOPES,
    "model_size": tuple(SIZE_PRESETS),
    "weights": ("fixed", "searched"),
    "submission_column": tuple(COLUMN_RULES),
}


@dataclass(frozen=True)
class RunConfig:
    """Everything a run needs. ``examples/forecast.yaml`` explains each setting."""

    train_path: str
    output_dir: str
    test_path: str | None = None
    sample_path: str | None = None
    val_path: str | None = None
    centroids_path: str | None = None
    prepared_dir: str | None = None
    cache_dir: str | None = None
    first_rows: int | None = None

    val_ratio: float = DEFAULT_RATIO
    seed: int = DEFAULT_SEED
    split_format: str = "parquet"

    n_clusters: int = DEFAULT_N_CLUSTERS
    validation_means: str = "raw"
    keep_unclustered: bool = False
    fill_target: bool = True

    latitude: float = FLEET_LATITUDE
    longitude: float = FLEET_LONGITUDE
    fill_scope: str = "fleet"

    mode: str = "ensemble"
    model_size: str = DEFAULT_SIZE
    models: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)

    weights: str = "fixed"
    submission_column: str = "target_or_last"

    def __post_init__(self):
        for name, choices in _ALLOWED_VALUES.items():
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"{name} must be one of {', '.join(choices)}, not {getattr(self, name)!r}"
                )
        unknown_families = sorted(set(self.models) - set(FAMILIES))
        if unknown_families:
            raise ValueError(f"models names no family: {', '.join(unknown_families)}")

    @classmethod
    def from_file(cls, path: str) -> "RunConfig":
        """Read the settings from a YAML or JSON file."""
        settings = yaml.safe_load(Path(path).read_text(encoding="utf-8"))
        try:
            return cls(**(settings or {}))
        except TypeError as exc:
            raise ValueError(f"{path} is no valid configuration: {exc}") from exc

    def boosting(self, family: str, **overrides) -> BoostingConfig:
        """Return a model family's config: the ``model_size`` preset, updated with ``models`` and then ``overrides``."""
        return get_boosting_config(
            family,
            self.model_size,
            **{"seed": self.seed, **self.models.get(family, {}), **overrides},
        )

    def model_settings(self, **overrides) -> dict[str, BoostingConfig]:
        """Return configs keyed by model family: the one named by ``mode``, or all three if ``mode`` is not a family."""
        families = [self.mode] if self.mode in FAMILIES else FAMILIES
        return {family: self.boosting(family, **overrides) for family in families}
