"""A deployment's locations and model settings, read from a TOML file such as `movescore.example.toml`."""

from __future__ import annotations

import tomllib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

from movescore.errors import ConfigError
from movescore.models.learners import RandomForest
from movescore.plans.training import TrainingSettings
from movescore.schemas import DAILY, NETWORKS, PUBLISHED, TRAINING
from movescore.sources.inputs import InputSource

_LOCATIONS = (TRAINING, DAILY, PUBLISHED, "outcomes", "score_log", "output", "state")
_FOREST_SETTINGS = ("num_trees", "max_depth", "seed")
_TRAINING_SETTINGS = ("features", "divisor", "cutoff", "seed", "most_bagged_rows")


@dataclass(frozen=True)
class Config:
    """Data locations and model training settings."""

    locations: Mapping[str, str | Mapping[str, str]]
    networks: Sequence[str] = NETWORKS
    fmt: str = "parquet"
    settings: TrainingSettings = TrainingSettings()

    @classmethod
    def read(cls, path: str | Path) -> Config:
        """Load a TOML config file. Unknown keys are rejected so a typo cannot silently fall back to a default."""
        try:
            raw_config = tomllib.loads(Path(path).read_text())
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise ConfigError(
                f"Cannot read the configuration {path}: {error}"
            ) from error
        locations = raw_config.get("locations", {})
        model_config = raw_config.get("model", {})
        _reject_unknown_keys(raw_config, ("networks", "format", "locations", "model"))
        _reject_unknown_keys(locations, _LOCATIONS)
        _reject_unknown_keys(model_config, _FOREST_SETTINGS + _TRAINING_SETTINGS)
        forest = RandomForest(**_select_settings(model_config, _FOREST_SETTINGS))
        settings = TrainingSettings(
            learner=forest, **_select_settings(model_config, _TRAINING_SETTINGS)
        )
        return cls(
            locations,
            tuple(raw_config.get("networks", cls.networks)),
            raw_config.get("format", cls.fmt),
            settings,
        )

    def location(self, name: str) -> str | Mapping[str, str]:
        """Return a required location, raising `ConfigError` if it is not configured."""
        if name not in self.locations:
            raise ConfigError(f"The configuration lacks locations.{name}")
        return self.locations[name]

    def state(self, name: str) -> str:
        """Return the directory where a job persists state between runs."""
        return f"{self.location('state').rstrip('/')}/{name}"

    def input(self, kind: str) -> InputSource:
        """Return the input source for `kind`, such as training or daily, expanding any `{network}` placeholder."""
        location = self.location(kind)
        if isinstance(location, str) and "{network}" in location:
            location = {
                network: location.replace("{network}", network)
                for network in self.networks
            }
        return InputSource(kind, location, self.fmt)


def _reject_unknown_keys(section: Mapping, allowed_keys: Iterable[str]) -> None:
    if unknown_keys := sorted(set(section).difference(allowed_keys)):
        raise ConfigError(
            f"Unknown keys in the configuration: {', '.join(unknown_keys)}"
        )


def _select_settings(section: Mapping, keys: Sequence[str]) -> dict:
    return {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in section.items()
        if key in keys
    }
