"""Hyperparameters and size presets for the three families of boosted trees."""

from dataclasses import dataclass, replace

from sunweave.operators.holdout import DEFAULT_SEED


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters of one model.

    ``loss`` is ``squared`` or ``absolute``. Rows are resampled per tree at ``row_share``, and features per split at
    ``feature_share``.
    """

    loss: str
    n_trees: int
    max_depth: int
    rate: float
    row_share: float = 1.0
    feature_share: float = 1.0
    max_leaves: int | None = None
    min_leaf_rows: int = 1
    cluster_as_category: bool = False
    log_target: bool = False
    max_bins: int = 32
    seed: int = DEFAULT_SEED

    @property
    def steps_by_signs(self) -> bool:
        """Whether any tree fits only the signs of the residuals, as all but the first do under absolute error."""
        return self.loss == "absolute" and self.n_trees > 1

    @property
    def step_size(self) -> float:
        """The weight of each tree after the first. Under squared error, those trees fit twice the residual."""
        return self.rate / 2 if self.loss == "squared" else self.rate

    @property
    def most_leaves(self) -> int:
        """The maximum number of leaves per tree, given both ``max_depth`` and ``max_leaves``."""
        return min(self.max_leaves or 2**self.max_depth, 2**self.max_depth)

    @property
    def least_leaf_share(self) -> float:
        """The minimum fraction of rows per leaf. Enforces ``max_leaves``: a minimum of 1/n allows at most n leaves."""
        return (
            min(1 / self.max_leaves, 0.49)
            if self.most_leaves < 2**self.max_depth
            else 0.0
        )


# Hyperparameters tuned for each family individually. Leafwise trees are bounded by max_leaves rather than max_depth.
_FULL_PRESET = {
    "leafwise": BoostingConfig(
        "squared",
        4000,
        30,
        0.046349,
        row_share=0.9,
        feature_share=0.8,
        max_leaves=110,
        cluster_as_category=True,
    ),
    "squared": BoostingConfig(
        "squared", 6000, 11, 0.035, row_share=0.856, feature_share=0.835
    ),
    "absolute": BoostingConfig("absolute", 2000, 11, 0.5, cluster_as_category=True),
}

DEFAULT_SIZE = "standard"
SIZE_PRESETS = {
    "full": _FULL_PRESET,
    # Hyperparameters tuned for training all three families as an ensemble.
    "full_ensemble": {
        "leafwise": replace(_FULL_PRESET["leafwise"], n_trees=3000),
        "squared": replace(
            _FULL_PRESET["squared"], n_trees=3000, max_depth=9, rate=0.05
        ),
        "absolute": replace(
            _FULL_PRESET["absolute"], n_trees=3000, max_depth=8, rate=0.05
        ),
    },
    # Spark scans the data once per level of every tree, so the default uses fewer trees and a higher learning rate.
    # A depth of 6 already satisfies max_leaves, so those trees avoid the coarse minimum leaf fraction.
    "standard": {
        family: replace(
            settings,
            n_trees=20,
            max_depth=6 if settings.max_leaves else 7,
            rate=0.3,
            min_leaf_rows=20,
        )
        for family, settings in _FULL_PRESET.items()
    },
    # For smoke-testing a configuration.
    "compact": {
        family: replace(settings, n_trees=5, max_depth=6, rate=0.5)
        for family, settings in _FULL_PRESET.items()
    },
}

# Candidate (n_trees, max_depth, rate) values for tuning the squared-error family.
SQUARED_CANDIDATES = ((3000, 9, 0.05), (5000, 11, 0.04), (6000, 11, 0.035))


def get_boosting_config(
    family: str, size: str = DEFAULT_SIZE, **overrides
) -> BoostingConfig:
    """Return a family's config from ``SIZE_PRESETS`` with ``overrides`` applied."""
    return replace(SIZE_PRESETS[size][family], **overrides)
