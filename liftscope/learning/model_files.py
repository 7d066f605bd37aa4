"""Save and load a predictor as a dict of its arrays, plus the Spark ML models and encoding tables it references."""

from __future__ import annotations

from functools import cache, partial
from typing import Any

from pyspark import ml

from liftscope.learning.level_scores import (
    TargetEncoding,
    EncodingTable,
    FeatureView,
    Viewed,
)
from liftscope.learning.predictors import Predictor, predictor_from_dict
from liftscope.learning.spark_models import SparkModel
from liftscope.runtime import run_concurrently, hold
from liftscope.sources.outputs import Folder


def save_predictor(predictor: Predictor, folder: Folder) -> dict[str, Any]:
    """Serialize a predictor to a dict, writing its Spark ML models and encoding tables to ``folder``."""
    models, tables = {}, {}
    for member in predictor.members():
        if isinstance(member, Viewed):
            for encoding in member.view.scores:
                tables.setdefault(encoding.table, set()).add(encoding.column)
            member = member.inner
        if isinstance(member, SparkModel):
            models[member.model.uid] = member.model
    run_concurrently(
        folder.spark,
        [partial(model.save, folder.path_of(name)) for name, model in models.items()],
    )
    folder.write_tables(
        **{
            table.name: table.rows.select("level", *sorted(columns))
            for table, columns in tables.items()
        }
    )
    return predictor.to_dict()


def load_predictor(document: dict[str, Any], folder: Folder) -> Predictor:
    """Load a predictor saved by :func:`save_predictor`. Custom pipeline stage classes must be importable."""
    load_model = cache(lambda name: ml.PipelineModel.load(folder.path_of(name)))
    load_table = cache(
        lambda category, name: EncodingTable(
            category, hold(folder.read_table(name)), name
        )
    )

    def load_spark_dependent(spec: dict[str, Any]) -> Predictor:
        fields = {name: value for name, value in spec.items() if name != "form"}
        if spec["form"] == "SparkModel":
            return SparkModel(**fields | {"model": load_model(spec["model"])})
        encodings = (
            TargetEncoding(
                load_table(s["category"], s["table"]), s["column"], tuple(s["edges"])
            )
            for s in spec["scores"]
        )
        return Viewed(
            predictor_from_dict(spec["inner"], load_spark_dependent),
            FeatureView(tuple(spec["positions"]), tuple(encodings)),
        )

    return predictor_from_dict(document, load_spark_dependent)
