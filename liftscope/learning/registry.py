"""Registry that lets configurations and bundles refer to custom estimators and learners by name."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark import ml

from liftscope.settings import require
from liftscope.sources import storage
from liftscope.sources.outputs import Folder

_ESTIMATORS: dict[str, ml.Estimator] = {}


def validate_name(name: str) -> None:
    """Check that a name is safe to use in paths and column names."""
    require(
        re.fullmatch(r"[A-Za-z]\w*", name),
        f"A name is a letter and then letters, digits or _, not {name!r}",
    )


def register_estimator(estimator: ml.Estimator, name: str | None = None) -> str:
    """Register an unfitted ``pyspark.ml`` estimator or pipeline and return its name, which defaults to its uid."""
    require(
        isinstance(estimator, ml.Estimator),
        f"{estimator!r} is not an Estimator of pyspark.ml",
    )
    validate_name(name := name or estimator.uid)
    _ESTIMATORS[name] = estimator
    return name


def estimator_class(name: str, probability: bool) -> type[ml.Estimator]:
    """Resolve a name to a registered estimator's class, or to a built-in regressor or probabilistic classifier."""
    if name in _ESTIMATORS:
        return type(_ESTIMATORS[name])
    module, base_name = (
        (ml.classification, "ProbabilisticClassifier")
        if probability
        else (ml.regression, "Regressor")
    )
    cls = getattr(module, name, None)
    is_builtin = isinstance(cls, type) and issubclass(cls, getattr(module, base_name))
    require(
        is_builtin, f"Unknown {base_name}: {name}; registered are {sorted(_ESTIMATORS)}"
    )
    return cls


def new_estimator(name: str, probability: bool = False) -> ml.Estimator:
    """Return a new estimator instance that can be configured without affecting other fits."""
    return (
        _ESTIMATORS[name].copy()
        if name in _ESTIMATORS
        else estimator_class(name, probability)()
    )


def save_estimators(settings: Any, folder: Folder) -> None:
    """Save every registered estimator referenced in ``settings``, in its unfitted state."""
    for name in _ESTIMATORS.keys() & set(_iter_strings(settings)):
        ml.Pipeline(stages=[_ESTIMATORS[name]]).save(folder.path_of(name))


def restore_estimators(folder: Folder) -> None:
    """Load and register estimators saved by :func:`save_estimators`. Custom stage classes must be importable."""
    for name in storage.list_names(folder.spark, folder.path):
        register_estimator(ml.Pipeline.load(folder.path_of(name)).getStages()[0], name)


def _iter_strings(value: Any) -> Iterator[str]:
    if isinstance(value, str):
        yield value
    elif isinstance(value, (Mapping, list, tuple)):
        for item in value.values() if isinstance(value, Mapping) else value:
            yield from _iter_strings(item)
