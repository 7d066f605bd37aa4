"""Model bundles: self-contained folders of artifacts for scoring new rows.

A bundle contains ``models/<name>.json`` along with any Spark ML models and category level tables, the fitted feature
encoding, the raw-data preprocessor if one was used, the input schema, metadata, and the configuration
with the caller's unfitted ``estimators``. Its ``registry.json`` lists the models with their metrics and identifies
the champion. The registry is written last, so a bundle without one is incomplete and cannot be loaded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from liftscope import __version__
from liftscope.learning.estimator import EffectModel
from liftscope.learning.features import FeatureSpace
from liftscope.learning.model_files import load_predictor, save_predictor
from liftscope.learning.registry import restore_estimators, save_estimators
from liftscope.operators.preprocessing import Preprocessor
from liftscope.operators.schema import conform
from liftscope.settings import require
from liftscope.sources import storage
from liftscope.sources.outputs import Folder


@dataclass(frozen=True)
class BundledModel:
    """A model to be saved, with its training row count and validation metrics."""

    model: EffectModel
    fit_rows: int
    metrics: Mapping[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class Bundle:
    """A saved bundle. Models are loaded lazily and cached."""

    folder: Folder
    registry: Mapping[str, Any]
    metadata: Mapping[str, Any]
    space: FeatureSpace
    preprocessor: Preprocessor | None
    _models: dict[str, EffectModel] = field(
        default_factory=dict, init=False, repr=False
    )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Bundle:
        folder = Folder(spark, path)
        registry = _read_registry(folder)
        preprocessor = (
            Preprocessor.load(folder / "preprocessor")
            if folder.has("preprocessor")
            else None
        )
        feature_space = FeatureSpace.from_dict(folder.read_json("encoding"))
        return cls(
            folder, registry, folder.read_json("metadata"), feature_space, preprocessor
        )

    @property
    def bundle_id(self) -> str:
        return self.metadata["bundle_id"]

    @property
    def champion(self) -> str | None:
        return self.registry["champion"]

    @property
    def model_names(self) -> list[str]:
        return list(self.registry["models"])

    @property
    def arms(self) -> int:
        return len(self.metadata["treatment_groups"]) - 1

    @property
    def input_schema(self) -> StructType:
        """The expected schema of the scoring input."""
        return StructType.fromJson(self.folder.read_json("schema"))

    def config(self) -> dict[str, Any] | None:
        """Load the bundle's configuration for retraining, and register the custom estimators it references."""
        restore_estimators(self.folder / "estimators")
        return self.folder.read_json("config")

    def chosen(self, names: Sequence[str] = ()) -> list[str]:
        """Return the given model names, defaulting to the champion, or to all models if there is no champion."""
        return list(names) or ([self.champion] if self.champion else self.model_names)

    def model(self, name: str) -> EffectModel:
        _require_model(self.registry, name, self.folder)
        if name not in self._models:
            model_spec = storage.read_json(
                self.folder.spark,
                self.folder.path_of(self.registry["models"][name]["path"]),
            )
            predictor = load_predictor(model_spec, self.folder / f"models/{name}")
            self._models[name] = EffectModel(self.space, predictor, self.arms)
        return self._models[name]

    def model_input(self, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Transform raw rows into the features used in training, passing through the ``keep`` columns."""
        schema = self.preprocessor.schema if self.preprocessor else self.space.schema
        passthrough_cols = [
            name for name in keep if name.lower() not in map(str.lower, schema.names)
        ]
        return (
            self.preprocessor.transform(rows, passthrough_cols)
            if self.preprocessor
            else conform(rows, schema, passthrough_cols)
        )


def require_unused_path(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` is not empty. Bundles are never overwritten, because published scores reference them by name."""
    if storage.list_names(spark, path):
        raise FileExistsError(f"The bundle {path} exists already.")


def save_bundle(
    folder: Folder,
    models: Mapping[str, BundledModel],
    champion: str | None,
    *,
    selection: Mapping[str, Any] | None = None,
    config: Mapping[str, Any] | None = None,
    preprocessor: Preprocessor | None = None,
) -> None:
    """Save models that share a feature space as a bundle, using the folder name as the bundle ID."""
    require(
        champion is None or champion in models,
        f"The champion {champion!r} is not among {list(models)}",
    )
    first_entry = next(iter(models.values()))
    feature_space = first_entry.model.space
    require(
        all(entry.model.space == feature_space for entry in models.values()),
        "Bundled models must share their features.",
    )
    require_unused_path(folder.spark, folder.path)
    metadata = {
        "bundle_id": folder.path.rstrip("/").rpartition("/")[2],
        "created_at": datetime.now(UTC).isoformat(),
        "library_version": __version__,
        "treatment_groups": list(range(first_entry.model.arms + 1)),
        "features": feature_space.names,
        "refit_rows": first_entry.fit_rows,
    }
    folder.write_json("metadata", metadata)
    folder.write_json("config", config)
    save_estimators(config, folder / "estimators")
    folder.write_json("encoding", feature_space.to_dict())
    folder.write_json("schema", (preprocessor or feature_space).schema.jsonValue())
    if preprocessor:
        preprocessor.save(folder / "preprocessor")
    entries = {}
    for name, entry in models.items():
        folder.write_json(
            f"models/{name}",
            save_predictor(entry.model.predictor, folder / f"models/{name}"),
        )
        entries[name] = {
            "path": f"models/{name}.json",
            "fit_rows": entry.fit_rows,
            "metrics": dict(entry.metrics),
        }
    folder.update_json(
        "registry", {"champion": champion, "selection": selection, "models": entries}
    )


def promote(spark: SparkSession, path: str, model_name: str) -> None:
    """Promote a saved model to champion. Only the registry is updated; no model is refitted."""
    folder = Folder(spark, path)
    registry = _read_registry(folder)
    _require_model(registry, model_name, folder)
    if registry["champion"] != model_name:
        folder.update_json("registry", registry | {"champion": model_name})


def _read_registry(folder: Folder) -> dict[str, Any]:
    if not folder.has("registry.json"):
        raise FileNotFoundError(f"{folder.path} is not a bundle: it has no registry.")
    return folder.read_json("registry")


def _require_model(registry: Mapping[str, Any], name: str, folder: Folder) -> None:
    require(
        name in registry["models"],
        f"The bundle {folder.path} holds no {name!r}, only {list(registry['models'])}",
    )
