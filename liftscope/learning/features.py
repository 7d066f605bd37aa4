"""Binning and encoding of raw feature columns for model input.

Numeric features are binned at exact quantiles of all rows, and each categorical level gets its own bin.
Missing values are binned like any other value and unseen levels share a bin, so no row is ever dropped.
Only constant columns are ignored. The levels of high-cardinality features are not collected to the
driver; models use their scores instead (:mod:`liftscope.learning.level_scores`).
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from liftscope.functions.sql import array, derive, double, aliased_columns, over, quoted
from liftscope.functions.values import (
    finite_or,
    is_text,
    level_label,
    level_text,
    to_double,
)
from liftscope.learning.predictors import (
    Binner,
    NumericBinner,
    CategoricalBinner,
    Passed,
    Points,
    Predictor,
    Stack,
)
from liftscope.operators.array_sums import to_list_array, to_matrix
from liftscope.operators.ordering import is_small_group, running_totals
from liftscope.operators.preprocessing import check_feature_type
from liftscope.operators.schema import conformed_values
from liftscope.runtime import run_concurrently, materialize
from liftscope.settings import Settings, require

DEFAULT_BINS = 32
MAX_BINS = 1024

# Models store every level of a categorical feature up to this cardinality, and only the frequent levels above it.
DEFAULT_NAMED_LEVELS = 255
COMMON_SHARE = 0.02


class SparkDependentModel(Predictor):
    """A fitted model that needs Spark to add helper columns before tasks can evaluate it."""

    # Whether the helper columns include the model's own output. If so, tasks cannot rescore modified rows.
    is_external = False

    @classmethod
    def prepare(
        cls, models: Sequence[SparkDependentModel], binding: PredictorBinding
    ) -> None:
        """Add the helper columns shared by models of this class."""

    def bound(self, binding: PredictorBinding) -> Predictor:
        """Add any model-specific columns and return the predictor that tasks evaluate in place of this model."""
        raise NotImplementedError

    def __reduce__(self) -> tuple:
        raise TypeError(
            "This model is more than a column; apply it by with_outputs or transform."
        )


class External(SparkDependentModel):
    """A fitted model whose ``width`` outputs are computed by Spark before tasks combine them with other models."""

    is_external = True
    width: int

    def transform(
        self, rows: DataFrame, space: FeatureSpace, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Score the features in ``rows``, returning ``passthrough_cols`` and the ``_outputs`` array column."""
        raise NotImplementedError

    def bound(self, binding: PredictorBinding) -> Predictor:
        return self.bound_to(binding, binding.base, range(len(binding.base.features)))

    def bound_to(
        self, binding: PredictorBinding, space: FeatureSpace, positions: Sequence[int]
    ) -> Predictor:
        """Like :meth:`bound`, for a model whose ``space`` maps to ``positions`` in the binding's feature space."""
        feature_exprs = list(
            conformed_values(binding.rows.schema, binding.space.schema).values()
        )
        # Alias the input columns to avoid name collisions with columns the model adds.
        aliases = {name: f"_kept_{i}" for i, name in enumerate(binding.rows.columns)}
        passthrough = {alias: quoted(name) for name, alias in aliases.items()}
        input_cols = aliased_columns(
            **passthrough,
            **{
                name: feature_exprs[position]
                for name, position in zip(space.names, positions)
            },
        )
        output_positions = [
            binding.add((self, i), Feature("", "double", edges=(0.0,)))
            for i in range(self.width)
        ]
        outputs = {
            binding.space.names[position]: f"_outputs[{i}]"
            for i, position in enumerate(output_positions)
        }
        binding.rows = self.transform(
            binding.rows.select(*input_cols), space, list(passthrough)
        ).select(*aliased_columns(**aliases | outputs))
        return Stack(list(map(Passed, output_positions)))


def has_external(predictor: Predictor) -> bool:
    return any(
        isinstance(model, SparkDependentModel) and model.is_external
        for model in predictor.members()
    )


class PredictorBinding:
    """Holds ``rows`` with a predictor's helper columns added, and the bound ``predictor`` that tasks evaluate.

    ``space`` contains the ``base`` features followed by the helper columns. ``carriers`` lists, for each base
    feature, its own position and those of the columns derived from it.
    """

    def __init__(self, rows: DataFrame, base: FeatureSpace, predictor: Predictor):
        self.rows = rows
        self.base = base
        self.space = base
        self.positions: dict[Hashable, int] = {}
        self.carriers = [[position] for position in range(len(base.features))]
        models = [
            model
            for model in dict.fromkeys(predictor.members())
            if isinstance(model, SparkDependentModel)
        ]
        for model_class in dict.fromkeys(map(type, models)):
            model_class.prepare(
                [model for model in models if type(model) is model_class], self
            )
        bound_models = {model: model.bound(self) for model in models}
        self.predictor = predictor.replaced(
            lambda model: bound_models.get(model, model)
        )

    @property
    def added(self) -> list[str]:
        return self.space.names[len(self.base.features) :]

    def add(self, key: Hashable, feature: Feature, owner: int | None = None) -> int:
        """Register a feature under an internal name and return its position. The caller must add its column."""
        if key not in self.positions:
            position = self.positions[key] = len(self.space.features)
            self.space = FeatureSpace(
                (*self.space.features, replace(feature, name=f"_added_{position}"))
            )
            if owner is not None:
                self.carriers[owner].append(position)
        return self.positions[key]


@dataclass(frozen=True)
class Feature(Settings):
    """A numeric feature with its interior bin ``edges`` and mean (``centre``), or a categorical feature.

    Categorical ``levels`` are sorted by descending row count (``level_rows``) and encoded as hashed ``keys``.
    For high-cardinality features (``has_many_levels``), only the frequent levels are stored.
    """

    name: str
    data_type: str
    edges: tuple[float, ...] = ()
    centre: float = 0.0
    levels: tuple[str, ...] | None = None
    keys: tuple[float, ...] = ()
    level_rows: tuple[int, ...] = ()
    has_many_levels: bool = False

    @property
    def is_categorical(self) -> bool:
        return self.levels is not None

    @property
    def n_bins(self) -> int:
        if self.is_categorical:
            return 1 + len(self.levels)
        return len(self.edges) + 2 if self.edges else 1

    @property
    def binner(self) -> Binner:
        return (
            CategoricalBinner(np.array(self.keys))
            if self.levels
            else NumericBinner(np.array(self.edges))
        )

    def common_levels(self, min_rows: int) -> int:
        """Count the levels with enough rows to fit a coefficient: ``min_rows``, or 2% of the rows if that is lower."""
        threshold = min(min_rows, sum(self.level_rows) / 50)
        return sum(n_rows >= threshold for n_rows in self.level_rows)


@dataclass(frozen=True)
class FeatureSpace(Settings):
    """A model's features, with methods to encode and score DataFrames."""

    features: tuple[Feature, ...]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        names: Sequence[str],
        categorical: Sequence[str],
        n_rows: int,
        max_bins: int = DEFAULT_BINS,
        named_levels: int = DEFAULT_NAMED_LEVELS,
    ) -> FeatureSpace:
        """Fit bins on all ``n_rows`` training rows. String columns and those in ``categorical`` are categorical."""
        require(names, "A model needs at least one feature.")
        require(
            4 <= max_bins <= MAX_BINS, f"max_bins must lie between 4 and {MAX_BINS}"
        )
        require(named_levels >= 2, "named_levels must be at least 2")
        types = {name: check_feature_type(rows.schema[name]) for name in names}
        categorical_cols = [
            name for name in names if name in categorical or is_text(types[name])
        ]
        numeric_cols = [name for name in names if name not in categorical_cols]
        numeric_bins, categorical_bins = run_concurrently(
            rows.sparkSession,
            [
                lambda: _fit_numeric_bins(rows, numeric_cols, n_rows, max_bins),
                lambda: _fit_categorical_bins(
                    rows, categorical_cols, n_rows, named_levels
                ),
            ],
        )
        bins_by_name = numeric_bins | categorical_bins
        return cls(
            tuple(
                Feature(name, types[name].jsonValue(), **bins_by_name[name])
                for name in names
            )
        )

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def categorical(self) -> list[str]:
        return [feature.name for feature in self.features if feature.is_categorical]

    @property
    def numeric(self) -> list[str]:
        return [feature.name for feature in self.features if not feature.is_categorical]

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField.fromJson({"name": f.name, "type": f.data_type})
                for f in self.features
            ]
        )

    @property
    def binners(self) -> list[Binner]:
        """The per-feature binners that :meth:`Points.from_matrix` applies to encoded rows."""
        return [feature.binner for feature in self.features]

    @property
    def n_bins(self) -> list[int]:
        return [feature.n_bins for feature in self.features]

    def narrowed(self, names: Sequence[str]) -> FeatureSpace:
        return FeatureSpace(
            tuple(feature for feature in self.features if feature.name in names)
        )

    def positions(self, names: Sequence[str] | None) -> tuple[int, ...]:
        """Return the positions of the named features (default: all), ignoring case and skipping unknown names."""
        requested = {name.lower() for name in names or self.names}
        matches = tuple(
            position
            for position, name in enumerate(self.names)
            if name.lower() in requested
        )
        require(matches, f"None of {names} is among the features {self.names}")
        return matches

    def level_of(self, rows: DataFrame, name: str) -> str:
        """Return SQL for a categorical feature's level label, after conforming it to the training type."""
        schema = StructType([self.schema[name]])
        return level_label(
            conformed_values(rows.schema, schema)[name], schema[name].dataType
        )

    def plain_values(self, rows: DataFrame) -> dict[str, str]:
        """Return SQL for each conformed feature: a string if categorical, a finite double if numeric, or null."""
        schema = self.schema
        return {
            field.name: (
                level_text(value, field.dataType)
                if feature.is_categorical
                else finite_or(f"DOUBLE({value})")
            )
            for feature, field, value in zip(
                self.features, schema, conformed_values(rows.schema, schema).values()
            )
        }

    def vector(self, rows: DataFrame) -> Column:
        """Conform the features of ``rows`` to the training schema and encode them as one array of doubles."""
        schema = self.schema
        feature_exprs = conformed_values(rows.schema, schema)
        encoded = []
        for feature, field in zip(self.features, schema):
            if feature.n_bins == 1:
                encoded.append(double(None))
            elif feature.is_categorical:
                encoded.append(
                    _level_hash(
                        level_label(feature_exprs[feature.name], field.dataType)
                    )
                )
            else:
                encoded.append(
                    finite_or(f"CAST({feature_exprs[feature.name]} AS DOUBLE)")
                )
        return expr(array(encoded))

    def apply(
        self, vector: Column, batch_fn: Callable[..., np.ndarray], *extra_cols: str
    ) -> Column:
        """Build an array column by calling ``batch_fn`` on each feature batch, with ``extra_cols`` as NumPy arrays."""
        binners = self.binners

        @arrow_udf(ArrayType(DoubleType()))
        def apply_model(*columns: pa.Array) -> pa.Array:
            batch = Points.from_matrix(to_matrix(columns[0], len(binners)), binners)
            return to_list_array(
                batch_fn(batch, *(column.to_numpy() for column in columns[1:]))
            )

        return apply_model(vector, *extra_cols)

    def predict(self, rows: DataFrame, predictor: Predictor) -> Column:
        """Return the predictor's outputs as an array column."""
        return self.apply(self.vector(rows), predictor.predict)

    def predict_by_fold(
        self, rows: DataFrame, predictors: Mapping[int, Predictor]
    ) -> Column:
        """Score each row with the predictor for its ``fold``."""

        def predict_batch(batch: Points, folds: np.ndarray) -> np.ndarray:
            fold_indices = {fold: np.flatnonzero(folds == fold) for fold in predictors}
            outputs = {
                fold: predictors[fold].predict(batch.take(indices))
                for fold, indices in fold_indices.items()
            }
            result = np.full(
                (len(batch), max(output.shape[1] for output in outputs.values())),
                np.nan,
            )
            for fold, output in outputs.items():
                result[fold_indices[fold], : output.shape[1]] = output
            return result

        return self.apply(self.vector(rows), predict_batch, "fold")

    def with_outputs(
        self,
        rows: DataFrame,
        output_col: str,
        predictor: Predictor | Mapping[int, Predictor],
    ) -> DataFrame:
        """Add the outputs of a predictor, or of one predictor per ``fold``, as ``output_col``.

        Unlike the methods that return a column, this also supports Spark-dependent models.
        """
        by_fold = isinstance(predictor, Mapping)
        binding = PredictorBinding(
            rows, self, Stack(list(predictor.values())) if by_fold else predictor
        )
        if by_fold:
            outputs = binding.space.predict_by_fold(
                binding.rows, dict(zip(predictor, binding.predictor.parts))
            )
        elif expressions := binding.predictor.as_sql(binding.space.names):
            outputs = expr(array(expressions))
        else:
            outputs = binding.space.predict(binding.rows, binding.predictor)
        return binding.rows.withColumn(output_col, outputs).drop(*binding.added)


def _fit_numeric_bins(
    rows: DataFrame, names: Sequence[str], n_rows: int, max_bins: int
) -> dict[str, dict]:
    """Compute each column's bin edges and mean, collecting only the quantiles of its rows and distinct values."""
    if not names:
        return {}
    values_expr = array(
        f"{finite_or(to_double(quoted(name), rows.schema[name].dataType))} + 0"
        for name in names
    )
    values_df = rows.selectExpr(
        f"posexplode({values_expr}) AS (position, value)"
    ).filter("value IS NOT NULL")
    counts_df = values_df.groupBy("position", "value").count()
    if not is_small_group(rows.sparkSession, n_rows):
        counts_df = materialize(counts_df)
    sum_exprs = {
        "rows": "count",
        "place": "1L",
        "mass": f"value * (count / {max(n_rows, 1)})",
    }
    ranked_df = running_totals(
        counts_df, ["position"], ["value"], sum_exprs, at_most=n_rows
    )
    n_quantiles = max_bins - 1
    cuts_df = derive(
        ranked_df,
        row_shares=f"rows * {n_quantiles} DIV rows_total - (rows - count) * {n_quantiles} DIV rows_total",
        value_shares=f"place * {n_quantiles} DIV place_total - (place - 1) * {n_quantiles} DIV place_total",
    ).filter("row_shares > 0 OR value_shares > 0")
    cuts_by_name = {name: [] for name in names}
    for cut in sorted(cuts_df.collect(), key=lambda cut: cut.place):
        cuts_by_name[names[cut.position]].append(cut)
    return {
        name: (
            {
                "edges": _quantile_edges(cuts, n_rows, n_quantiles),
                "centre": cuts[0].mass_total * (n_rows / cuts[0].rows_total),
            }
            if cuts
            else {}
        )
        for name, cuts in cuts_by_name.items()
    }


def _quantile_edges(
    cuts: Sequence[Row], n_rows: int, n_quantiles: int
) -> tuple[float, ...]:
    """Select bin edges at row quantiles from the candidate cut points.

    A value spanning several quantiles gets a single bin, and the unused bins go to the remaining values.
    """
    *inner_cuts, last_cut = cuts
    if last_cut.place <= n_quantiles:
        return tuple(
            cut.value
            for cut in inner_cuts or ([last_cut] if last_cut.rows < n_rows else [])
        )
    edges = {cut.value for cut in inner_cuts if cut.row_shares}
    for previous, cut in zip([None, *cuts], cuts):
        if cut.row_shares > 1 and cut.place > 1:
            is_adjacent = previous is not None and previous.place == cut.place - 1
            edges.add(
                previous.value
                if is_adjacent
                else cut.value - (abs(cut.value) or 1) * 1e-11
            )
    unused_values = [cut.value for cut in inner_cuts if cut.value not in edges]
    n_extra = min(len(unused_values), n_quantiles - 1 - len(edges))
    return tuple(
        sorted(
            edges.union(
                unused_values[i * len(unused_values) // n_extra] for i in range(n_extra)
            )
        )
    )


def _fit_categorical_bins(
    rows: DataFrame, names: Sequence[str], n_rows: int, named_levels: int
) -> dict[str, dict]:
    if not names:
        return {}
    labels_expr = array(
        level_label(quoted(name), rows.schema[name].dataType) for name in names
    )
    counts_df = (
        rows.selectExpr(f"posexplode({labels_expr}) AS (position, label)")
        .groupBy("position", "label")
        .count()
    )
    # Take the most frequent levels per hash bucket first, so that no single task sorts all the levels of a column.
    n_buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_levels_df = derive(
        counts_df, key=_level_hash("label"), hash_range=f"BIGINT(key) % {n_buckets}"
    )
    for partition_cols in (["position", "hash_range"], ["position"]):
        rank_expr = f"row_number() {over(partition_cols, ['count DESC', 'label'])}"
        top_levels_df = derive(top_levels_df, place=rank_expr).filter(
            f"place <= {named_levels + 1}"
        )
    levels_by_name = {name: [] for name in names}
    for position, _, *level in sorted(
        top_levels_df.select("position", "place", "label", "key", "count").collect()
    ):
        levels_by_name[names[position]].append(level)

    def build_feature_fields(levels: list[list]) -> dict:
        is_high_cardinality = len(levels) > named_levels
        if len(levels) < 2 or is_high_cardinality:
            levels = [
                level for level in levels if COMMON_SHARE * n_rows <= level[-1] < n_rows
            ]
        level_fields = dict(
            zip(("levels", "keys", "level_rows"), zip(*levels[:named_levels]))
        )
        return {"levels": (), "has_many_levels": is_high_cardinality} | level_fields

    return {
        name: build_feature_fields(levels) for name, levels in levels_by_name.items()
    }


def _level_hash(label: str) -> str:
    """Return SQL for a level's hash, truncated to 52 bits so that a double represents it exactly."""
    return f"CAST(shiftrightunsigned(xxhash64({label}), 12) AS DOUBLE)"
