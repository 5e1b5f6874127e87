"""Settings and default values for each pipeline stage."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from typing import Any, Literal

SEED = 5566
MIN_RATING = 3.1
TRAIN_YEAR = 2000
MAX_GAP = 14 * 24 * 3600
MIN_IN_DEGREE = 3
VECTOR_SIZE = 128


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class GraphSettings:
    """Settings for filtering ratings and building the next-item graph.

    Consecutive ratings form a transition only if they are less than `max_gap` seconds apart.
    Set `train_year` to None to train on all years.
    """

    min_rating: float = MIN_RATING
    train_year: int | None = TRAIN_YEAR
    max_gap: int = MAX_GAP

    def __post_init__(self) -> None:
        _require(self.max_gap > 0, "max_gap must be positive")


@dataclass(frozen=True)
class HoldoutSettings:
    """Settings for the link prediction holdout: the fraction of edges held out and the negatives sampled per edge."""

    enabled: bool = True
    ratio: float = 0.2
    negative_multiplier: float = 1.0
    seed: int = SEED

    def __post_init__(self) -> None:
        _require(0 <= self.ratio <= 1, "ratio must lie between 0 and 1")
        _require(
            self.negative_multiplier >= 0, "negative_multiplier must not be negative"
        )


@dataclass(frozen=True)
class EvaluationSettings:
    """Settings for evaluating embeddings on link prediction. Without a holdout, the caller must supply the pairs."""

    enabled: bool = True


@dataclass(frozen=True)
class WalkSettings:
    """Settings for graph pruning and random walk generation.

    A corpus has either `n_walks` walks in total or `walks_per_item` walks from each item. With `n_walks`,
    a `uniform_ratio` fraction of the start nodes is assigned round-robin and the rest are sampled by popularity.
    """

    min_in_degree: int = MIN_IN_DEGREE
    n_walks: int = 1_000_000
    uniform_ratio: float = 0.05
    walks_per_item: int = 10
    stop_prob: float = 0.05
    max_length: int | None = None
    seed: int = SEED

    def __post_init__(self) -> None:
        _require(self.n_walks >= 0, "n_walks must not be negative")
        _require(self.walks_per_item >= 1, "walks_per_item must be at least 1")
        _require(0 <= self.uniform_ratio <= 1, "uniform_ratio must lie between 0 and 1")
        _require(0 <= self.stop_prob <= 1, "stop_prob must lie between 0 and 1")
        _require(
            self.max_length is None or self.max_length >= 1,
            "max_length must be at least 1",
        )
        _require(
            self.stop_prob > 0 or self.max_length is not None,
            "walks that never stop need a max_length",
        )


@dataclass(frozen=True)
class EmbeddingSettings:
    """Hyperparameters for skip-gram with negative sampling.

    Each context gets `negative` negative samples, drawn in proportion to item count raised to `ns_exponent`
    (0 samples uniformly). Items whose corpus frequency is well above `subsample` are downweighted; 0 disables
    this. `learning_rate` is the magnitude of a vector's first update. Vectors warm-started from an earlier run
    use `continuation_rate` times that rate.

    When training resumes from an existing model, negatives are drawn from its full vocabulary. If `noise_items`
    is set, the items absent from the new walks are represented by a weighted sample of roughly that size, and
    the rest are not loaded.

    Training runs in `n_blocks` parallel tasks. This value affects random sampling, so its default depends on
    corpus size and never on cluster size. Each task uses `n_threads` threads, defaulting to its share of the
    cluster's cores. The thread count does not affect results.
    """

    size: int = VECTOR_SIZE
    window: int = 7
    min_count: int = 1
    epochs: int = 5
    negative: int = 5
    ns_exponent: float = 0.0
    subsample: float = 1e-3
    learning_rate: float = 0.7
    continuation_rate: float = 0.25
    noise_items: int | None = None
    n_blocks: int | None = None
    n_threads: int | None = None
    seed: int = SEED

    def __post_init__(self) -> None:
        for name in (
            "size",
            "window",
            "min_count",
            "epochs",
            "negative",
            "learning_rate",
        ):
            _require(getattr(self, name) > 0, f"{name} must be positive")
        _require(self.subsample >= 0, "subsample must not be negative")
        _require(
            0 <= self.continuation_rate <= 1,
            "continuation_rate must lie between 0 and 1",
        )
        _require(
            self.n_blocks is None or self.n_blocks >= 2, "n_blocks must be at least 2"
        )
        for name in ("noise_items", "n_threads"):
            _require(
                getattr(self, name) is None or getattr(self, name) >= 1,
                f"{name} must be at least 1",
            )


@dataclass(frozen=True)
class IndexSettings:
    """Settings for the inverted file (IVF) nearest-neighbor index.

    Vectors are partitioned into `nlist` cells. Each item probes its `nprobe` nearest cells and keeps the top
    `topn` neighbors. Set `nlist` to "auto" to scale the number of cells with the square root of the item count.
    """

    topn: int = 100
    nlist: int | Literal["auto"] = 100
    nprobe: int = 20
    seed: int = SEED

    def __post_init__(self) -> None:
        _require(
            self.topn >= 1 and self.nprobe >= 1, "topn and nprobe must be at least 1"
        )
        _require(self.nlist == "auto" or self.nlist >= 1, "nlist must be at least 1")


@dataclass(frozen=True)
class Settings:
    """Top-level settings for a pipeline run."""

    graph: GraphSettings = GraphSettings()
    holdout: HoldoutSettings = HoldoutSettings()
    evaluation: EvaluationSettings = EvaluationSettings()
    walks: WalkSettings = WalkSettings()
    embedding: EmbeddingSettings = EmbeddingSettings()
    index: IndexSettings = IndexSettings()

    def updated(self, overrides: Mapping[str, Mapping[str, Any]]) -> Settings:
        """Return a copy with per-section overrides applied, such as `{"walks": {"n_walks": 5000}}`."""
        updated_sections = {}
        for name, values in overrides.items():
            _require(
                name in {field.name for field in fields(self)},
                f"unknown settings section: {name}",
            )
            section = getattr(self, name)
            unknown_keys = set(values) - {field.name for field in fields(section)}
            _require(
                not unknown_keys,
                f"unknown {name} settings: {', '.join(sorted(unknown_keys))}",
            )
            updated_sections[name] = replace(section, **values)
        return replace(self, **updated_sections)
