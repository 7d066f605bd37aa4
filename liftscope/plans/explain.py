"""Explain effect models with feature importances and segment-level treatment effect reports."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from liftscope.functions.sql import derive, quoted, text
from liftscope.functions.statistics import DEFAULT_SEED
from liftscope.learning.estimator import EffectModel
from liftscope.learning.importance import pooled_permutation_importance
from liftscope.learning.shapley import (
    BACKGROUND_ROWS,
    attribution_importance,
    sample_background,
    explode_attributions,
    shapley_values,
)
from liftscope.operators.comparison import importance_comparison
from liftscope.operators.sampling import by_cap, take_sample, with_row_keys
from liftscope.operators.segments import (
    feature_profile,
    feature_segment_report,
    segment_report,
)
from liftscope.plans.bundle import Bundle
from liftscope.runtime import run_concurrently, materialize
from liftscope.settings import Settings, require
from liftscope.sources.outputs import Folder, publishing

METHODS = ("shapley", "permutation", "both")


@dataclass(frozen=True)
class ExplainSettings(Settings):
    """Settings for feature importance and report granularity. If ``max_rows`` is unset, all rows are explained.

    ``exact`` requests exact Shapley values even for models that have no closed-form solution.
    """

    method: str = "shapley"
    background_rows: int = BACKGROUND_ROWS
    repeats: int = 5
    max_rows: int | None = None
    segments: int = 10
    top_features: int = 8
    max_bins: int = 6
    max_labels: int = 15
    profile_bins: int = 10
    seed: int = DEFAULT_SEED
    exact: bool = False

    def __post_init__(self) -> None:
        require(self.method in METHODS, f"method must be one of {METHODS}")
        require(
            min(self.background_rows, self.repeats, self.top_features, self.max_labels)
            >= 1,
            "Counts must be positive.",
        )
        require(
            min(self.segments, self.max_bins, self.profile_bins) >= 2,
            "Reports need at least two parts.",
        )


def explain_model(
    name: str,
    model: EffectModel | Mapping[int, EffectModel],
    rows: DataFrame,
    folder: Folder,
    settings: ExplainSettings = ExplainSettings(),
) -> DataFrame:
    """Write feature importances, segment reports and a report index, and return the importances.

    ``rows`` must have a unique ``row_id``. If ``model`` maps folds to models, each model explains the rows
    in its ``fold``. The Shapley method also writes per-row ``attributions`` with the base value, and the
    ``background`` sample. When both methods run, Shapley results are written to ``importances`` and
    permutation results to ``permutation_importances``.
    """
    models = (
        {f"fold = {fold}": fitted for fold, fitted in model.items()}
        if isinstance(model, Mapping)
        else {"true": model}
    )
    space = next(iter(models.values())).space
    if settings.max_rows:
        rows = take_sample(rows, by_cap(settings.max_rows), settings.seed)
    if "t" in rows.columns:
        rows = derive(rows, t="least(t, 1)")
    # Prefix internal columns with an underscore to avoid collisions with features named "model" or "score".
    rows = materialize(derive(rows, _model=text(name)))
    model_inputs = [
        (fitted, rows.filter(condition)) for condition, fitted in models.items()
    ]

    def union_and_materialize(dfs: Iterable[DataFrame]) -> DataFrame:
        return materialize(reduce(DataFrame.union, dfs))

    profiles = {"effect_profile": "_effect"}
    reports = {}
    compute_permutation_importance = partial(
        pooled_permutation_importance, model_inputs, settings.repeats, settings.seed
    )
    if settings.method == "permutation":
        effect_dfs = (
            fitted.space.with_outputs(df, "_effect", fitted.predictor)
            for fitted, df in model_inputs
        )
        scored_df, importances = (
            derive(union_and_materialize(effect_dfs), _effect="array_max(_effect)"),
            compute_permutation_importance(),
        )
    else:
        sampling_args = settings.background_rows, settings.seed
        background = sample_background(rows, space, *sampling_args)
        shapley_dfs = (
            shapley_values(fitted, df, background, *sampling_args, settings.exact)
            for fitted, df in model_inputs
        )
        scored_df = derive(union_and_materialize(shapley_dfs), _effect="effect")
        importances = attribution_importance(scored_df, space.names)
        profiles["attribution_profile"] = "attributions[feature]"
        reports["attributions"] = explode_attributions(
            scored_df.select("row_id", "effect", "base_value", "attributions")
        )
        reports["background"] = background
    if settings.method == "both":
        reports["permutation_importances"] = compute_permutation_importance
    top_importances = importances.filter(
        f"importance_rank <= {settings.top_features}"
    ).collect()
    top_features = space.narrowed([row.feature for row in top_importances])

    def build_feature_report(
        report_fn: Callable[..., DataFrame], *options: object
    ) -> DataFrame:
        return report_fn(
            scored_df,
            top_features.numeric,
            top_features.categorical,
            ["_model"],
            *options,
        ).withColumnRenamed("_model", "model")

    effects_df = scored_df.drop(*space.names).withColumnsRenamed(
        {"_model": "model", "_effect": "score"}
    )
    reports |= {
        "importances": importances,
        "segments": partial(segment_report, effects_df, segments=settings.segments),
        "feature_segments": partial(
            build_feature_report,
            feature_segment_report,
            settings.max_bins,
            settings.max_labels,
            "_effect",
        ),
    }
    for table_name, score_expr in profiles.items():
        reports[table_name] = partial(
            build_feature_report, feature_profile, settings.profile_bins, score_expr
        )
    folder.write_tables(**reports)
    index = {
        "model": name,
        "tables": list(reports),
        "top_features": top_features.names,
        "settings": settings.to_dict(),
    }
    folder.write_json("index", index)
    return importances


def explain_models(
    models: Mapping[str, EffectModel | Mapping[int, EffectModel]],
    rows: DataFrame,
    folder: Folder,
    settings: ExplainSettings = ExplainSettings(),
) -> DataFrame:
    """Explain all models concurrently on the same rows and return the first model's importances.

    The first model's reports are written to ``folder`` and the rest under ``challengers``. With multiple
    models, a ``comparison`` of their importances is also written.
    """
    primary, *challengers = models
    folders = {primary: folder} | {
        name: folder / "challengers" / name for name in challengers
    }
    jobs = [
        partial(explain_model, name, model, rows, folders[name], settings)
        for name, model in models.items()
    ]
    importances = dict(zip(models, run_concurrently(folder.spark, jobs)))
    if challengers:
        importance_expr = (
            "importance"
            if settings.method == "permutation"
            else "mean_abs AS importance"
        )
        columns = ("feature", "n_rows", importance_expr, "importance_rank")
        importance_dfs = (
            df.selectExpr(f"{text(name)} AS model", *columns)
            for name, df in importances.items()
        )
        folder.write_table(
            "comparison", importance_comparison(reduce(DataFrame.union, importance_dfs))
        )
    return importances[primary]


def explain_bundle(
    bundle_path: str,
    rows: DataFrame,
    output: str,
    model: str | None = None,
    settings: ExplainSettings = ExplainSettings(),
    key: str | None = None,
    also_explain: Sequence[str] = (),
) -> DataFrame:
    """Explain a bundle's champion or a named model on raw rows and publish the reports.

    Labels are not required and no models are fitted. The optional ``key`` column must be unique and becomes
    the ``row_id`` of the attributions. Models in ``also_explain`` are compared with the selected model to
    support review before promotion.
    """
    bundle = Bundle.load(rows.sparkSession, bundle_path)
    name = model or bundle.champion
    require(name, f"The bundle {bundle_path} has no champion; name a model.")
    selected_models = {
        model_name: bundle.model(model_name) for model_name in (name, *also_explain)
    }
    if key:
        input_df = bundle.model_input(derive(rows, row_id=quoted(key)), ["row_id"])
    else:
        input_df = with_row_keys(bundle.model_input(rows))
    with publishing(rows.sparkSession, output) as folder:
        return explain_models(selected_models, input_df, folder, settings)
