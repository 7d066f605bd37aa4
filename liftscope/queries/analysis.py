"""End-to-end analysis queries for the study and raw campaign data, covering each validation mode."""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from liftscope.functions.effects import best_treatment
from liftscope.functions.sql import array, explode_records, derive, text
from liftscope.functions.values import level_label
from liftscope.learning.base_tuning import TuningSettings
from liftscope.learning.boosting import BoostedTrees
from liftscope.learning.effect_learners import (
    ALL_LEARNERS,
    CausalForest,
    DRLearner,
    EffectLearner,
    LinearDML,
    NonparametricDML,
    SLearner,
    TLearner,
    XLearner,
    fit_learners,
)
from liftscope.learning.forests import SingleTree
from liftscope.learning.predictors import Stack
from liftscope.learning.selection import SelectionSettings
from liftscope.learning.spark_models import SparkModels
from liftscope.learning.surrogate import Surrogate
from liftscope.learning.training import TrainingSet
from liftscope.operators.comparison import SURROGATE
from liftscope.operators.metrics import BENCHMARK, METRICS
from liftscope.plans.analyze import Analysis, analyze
from liftscope.plans.bundle import Bundle
from liftscope.plans.config import (
    AnalysisConfig,
    BundleSettings,
    ChampionSettings,
    DoublyRobustSettings,
)
from liftscope.plans.explain import ExplainSettings
from liftscope.plans.prepare import prepare
from liftscope.plans.score import score_rows
from liftscope.queries import own_models
from liftscope.queries.preparation import EXPERIMENT_CONFIG
from liftscope.queries.selection import SCREENING
from liftscope.queries.tables import (
    GROUP_COUNTS,
    STUDY_NUMERIC_FEATURES,
    outputs,
    read_raw_table,
    study,
    table,
)
from liftscope.runtime import join_summary, local_table, new_scratch_path

MAILING_CONFIG = AnalysisConfig(
    models=(SLearner(), TLearner()), bundle=BundleSettings("mailing_v1")
)
OFFER_CONFIG = AnalysisConfig(
    models=(NonparametricDML(), DRLearner(), CausalForest()),
    groups=GROUP_COUNTS["offer"],
    champion=ChampionSettings("policy_value"),
    bundle=BundleSettings("offer_v1"),
)


def analyze_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold and in-sample mailing effects for two learners, with Qini scores and a champion flag."""
    analysis = _analyze_study(
        spark, data_dir, "mailing", MAILING_CONFIG, benchmark=True
    )
    return _with_qini(
        analysis, "fold", "effects[0] AS effect", "train_effects[0] AS train_effect"
    )


def analyze_multi_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold effects of the letter and call arms for three learners, with each learner's policy value."""
    analysis = _analyze_study(spark, data_dir, "offer", OFFER_CONFIG)
    policy_values_df = analysis.summary.filter("metric = 'policy_value'").selectExpr(
        "model", "metric_value AS policy_value"
    )
    return join_summary(analysis.predictions, policy_values_df, ["model"]).selectExpr(
        "model",
        "row_id",
        "t",
        "y",
        "fold",
        "effects[0] AS effect_1",
        "effects[1] AS effect_2",
        f"{best_treatment('effects')} AS optimal_treatment",
        "policy_value",
        _is_champion_expr(analysis),
    )


def analyze_external(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train four learners on the first campaign's raw extracts and predict effects for the later campaign."""
    train_df, eval_df = (
        read_raw_table(spark, data_dir, name)
        for name in ("campaign_extracts", "eval_extracts")
    )
    no_imputation_config = replace(
        EXPERIMENT_CONFIG, fill_method=None, evaluation_file=None
    )
    prepared = prepare(
        train_df,
        no_imputation_config,
        new_scratch_path(spark, "campaigns"),
        evaluation=eval_df,
    )
    models = (SLearner(), TLearner(), DRLearner(), NonparametricDML())
    analysis = analyze(
        prepared.table,
        AnalysisConfig(
            models, validation="external", bundle=BundleSettings("campaign_v1")
        ),
        new_scratch_path(spark, "analysis"),
        evaluation=prepared.evaluation,
        preprocessor=prepared.preprocessor,
    )
    return _with_qini(analysis, "effects[0] AS effect", where="is_eval")


def analyze_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted effects for two learners using an 80/20 train/test split of the mailing data."""
    config = replace(
        MAILING_CONFIG, models=(TLearner(), LinearDML()), validation="holdout"
    )
    analysis = _analyze_study(spark, data_dir, "mailing", config)
    return _with_qini(
        analysis, "is_eval AS is_test", "coalesce(effects, train_effects)[0] AS effect"
    )


def analyze_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout metrics for boosted-tree S- and T-learners and the historical benchmark."""
    base_learner = BoostedTrees(trees=200, max_depth=6, learning_rate=0.05)
    config = AnalysisConfig(
        (SLearner(base_learner), TLearner(base_learner)), validation="holdout"
    )
    analysis = _analyze_study(spark, data_dir, "mailing", config, benchmark=True)
    return analysis.metrics.selectExpr("*", _is_champion_expr(analysis))


def analyze_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate two learners on all rows, then evaluate them and the historical benchmark on masked rows only."""
    config = AnalysisConfig((XLearner(), DRLearner()), masked=True)
    analysis = _analyze_study(spark, data_dir, "mailing", config, benchmark=True)
    return _get_metrics_per_model(analysis).selectExpr(
        "model",
        f"{analysis.training.n_rows}L AS n_rows",
        "coalesce(n_rows, 0) AS n_eval",
        *METRICS,
        _is_champion_expr(analysis),
    )


def analyze_all_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full mailing analysis and return metrics for all seven learners, the surrogate and the benchmark."""
    config = replace(
        MAILING_CONFIG,
        models=ALL_LEARNERS,
        selection=SelectionSettings(SCREENING),
        tuning=TuningSettings(),
        surrogate=SingleTree(),
        doubly_robust=DoublyRobustSettings(),
        explanation=ExplainSettings(),
        reports=True,
    )
    analysis = _analyze_study(spark, data_dir, "mailing", config, benchmark=True)
    return _get_metrics_per_model(analysis).selectExpr(
        "model",
        f"decode(model, '{SURROGATE}', 'surrogate', '{BENCHMARK}', 'benchmark', 'learner') AS kind",
        f"{analysis.training.n_rows}L AS n_rows",
        f"{len(analysis.training.space.features)} AS n_features",
        *METRICS,
        _is_champion_expr(analysis),
    )


def compare_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature importance across three learners using mean absolute Shapley values on the full holdout set."""
    models = (SLearner(), TLearner(), DRLearner())
    model_names = tuple(model.name for model in models)
    config = AnalysisConfig(
        models,
        validation="holdout",
        explanation=ExplainSettings(),
        also_explain=model_names,
    )
    analysis = _analyze_study(spark, data_dir, "mailing", config)
    return analysis.folder.read_table("explanation/comparison").selectExpr(
        "*", _is_champion_expr(analysis)
    )


def analyze_tuned_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune boosted trees per task for five learners and return out-of-fold effects, bundle effects and parameters."""
    models = (SLearner(), TLearner(), XLearner(), DRLearner(), NonparametricDML())
    analysis = _analyze_study(
        spark,
        data_dir,
        "mailing",
        replace(MAILING_CONFIG, models=models, tuning=TuningSettings()),
    )
    best_params = (analysis.folder / "tuning").read_json("best")
    params_by_kind = {
        m.kind: {
            task: best_params[m.kind].get(role) for role, task in m.tuning_tasks.items()
        }
        for m in models
    }
    decode_args = ", ".join(
        f"{text(kind)}, {text(json.dumps(params, sort_keys=True))}"
        for kind, params in params_by_kind.items()
    )
    columns = (
        "fold",
        "effects[0] AS effect",
        "bundle_effect",
        f"decode(model, {decode_args}) AS params",
    )
    return _with_qini(_with_bundle_effects(analysis), *columns)


def analyze_custom_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate two learners using Spark ML linear and logistic regression on Pearson-pruned numeric features."""
    base_models = SparkModels.of(LinearRegression(), LogisticRegression())
    config = replace(
        MAILING_CONFIG,
        models=(
            TLearner(base_models),
            NonparametricDML(base_models, base_models, base_models),
        ),
        features=(*STUDY_NUMERIC_FEATURES, "has_email"),
        selection=SelectionSettings(methods=(), correlation_methods=("pearson",)),
    )
    analysis = _with_bundle_effects(_analyze_study(spark, data_dir, "mailing", config))
    features_expr = f"{array(map(text, analysis.training.space.names))} AS features"
    return _with_qini(
        analysis, "fold", features_expr, "effects[0] AS effect", "bundle_effect"
    )


def analyze_many_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate two T-learners on high-cardinality features: price cell (informative) and agent (noise)."""
    study_df = _with_high_cardinality_features(study(spark, data_dir, "mailing"))
    models = (
        TLearner(name="both_codes"),
        TLearner(name="agent_only", features=("agent",)),
    )
    config = replace(MAILING_CONFIG, models=models, features=("cell", "agent"))
    analysis = _with_bundle_effects(
        analyze(study_df, config, new_scratch_path(spark, "analysis"))
    )

    training, fits = analysis.training, analysis.fits
    outcome_models = {
        scope: Stack([fit.nuisances[scope] for fit in fits.values()])
        for scope in training.fold_scopes
    }
    explode_expr = explode_records(
        {"model": text(name), "mu": f"slice(_mu, {2 * i + 1}, 2)"}
        for i, name in enumerate(fits)
    )
    estimates_df = training.with_outputs("_mu", outcome_models).rows.select(
        "row_id", explode_expr
    )
    analysis = replace(
        analysis,
        predictions=analysis.predictions.join(estimates_df, ["model", "row_id"]),
    )
    columns = (
        "fold",
        "mu[0] AS mu0",
        "mu[1] AS mu1",
        "effects[0] AS effect",
        "bundle_effect",
    )
    return _with_qini(analysis, *columns).drop("is_champion")


def surrogate_many_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small surrogate tree to a T-learner on high-cardinality features and return each mailing row's rule."""
    training = TrainingSet.build(
        _with_high_cardinality_features(study(spark, data_dir, "mailing")),
        ("cell", "agent"),
        folds=1,
    )
    (teacher,) = fit_learners(training, [TLearner()])
    surrogate = Surrogate.of(
        training, teacher.final, SingleTree(max_leaves=8), folds=None
    )
    leaf_assignments_df = surrogate.with_leaf(surrogate.training.rows).selectExpr(
        "row_id",
        "cell",
        "agent",
        "teacher_effects[0] AS teacher_effect",
        "leaf_no",
        "leaf_rule",
        "leaf_effect",
    )
    with outputs(spark, "surrogate") as folder:
        return folder.write_tables(
            rows=leaf_assignments_df,
            leaves=surrogate.leaves(),
            levels=surrogate.level_scores(),
        )["rows"]


def _with_high_cardinality_features(df: DataFrame) -> DataFrame:
    """Add ``cell`` (a feature cross of premium and channel) and ``agent`` (one per 30 consecutive row IDs)."""
    cell_expr = " || '/' || ".join(
        level_label(name, df.schema[name].dataType)
        for name in ("monthly_premium", "channel")
    )
    return derive(
        df, cell=cell_expr, agent="STRING(row_id DIV 30 - INT(row_id % 30 < 0))"
    )


def analyze_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold and bundle effects for a custom pipeline and estimator, looked up by registered name."""
    analysis = analyze(
        *build_custom_models_study(study(spark, data_dir, "mailing")),
        new_scratch_path(spark, "analysis"),
    )
    return _with_qini(
        _with_bundle_effects(analysis), "fold", "effects[0] AS effect", "bundle_effect"
    )


def build_custom_models_study(df: DataFrame) -> tuple[DataFrame, AnalysisConfig]:
    """Register the two custom learners and return their study data and analysis config."""
    own_models.register()
    models = tuple(map(EffectLearner.from_dict, ("chained", "cell_rates")))
    cast_df = derive(
        df, **{name: f"DOUBLE({name})" for name in own_models.NUMERIC_FEATURES}
    )
    return cast_df, replace(MAILING_CONFIG, models=models, features=own_models.FEATURES)


def export_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a bundle and return its registry with each model's maximum absolute prediction difference after reload."""
    analysis = _analyze_study(
        spark, data_dir, "mailing", replace(MAILING_CONFIG, surrogate=SingleTree())
    )
    bundle = Bundle.load(spark, analysis.bundle_path)
    df = analysis.training.rows
    df = analysis.training.space.with_outputs(
        df, "fitted", Stack([m.predictor for m in analysis.models.values()])
    )
    scores_df = score_rows(bundle, df, ["fitted"], list(analysis.models))
    diff_exprs = (
        f"max(abs(fitted[{i}] - cate_{name})) AS {name}"
        for i, name in enumerate(analysis.models)
    )
    max_diffs = scores_df.selectExpr(*diff_exprs).fillna(0.0).first()
    records = []
    for name, entry in bundle.registry["models"].items():
        registry_fields = (
            entry["path"],
            entry["fit_rows"],
            entry["metrics"].get("qini"),
            name == bundle.champion,
        )
        records.append((name, bundle.bundle_id, *registry_fields, max_diffs[name]))
    schema = """model STRING, bundle_id STRING, artifact_path STRING, fit_rows BIGINT,
                qini DOUBLE, is_champion BOOLEAN, reload_gap DOUBLE"""
    return local_table(spark, records, schema)


def validate_multi_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a DR-learner's out-of-fold effects with each arm's doubly robust outcomes and BLP slope."""
    config = replace(
        OFFER_CONFIG,
        models=(DRLearner(),),
        doubly_robust=DoublyRobustSettings(),
        bundle=None,
    )
    analysis = _analyze_study(spark, data_dir, "offer", config)
    dr_folder = analysis.folder / "doubly_robust"
    outcomes_df = dr_folder.read_table("outcomes").join(
        analysis.predictions.select("row_id", "effects"), "row_id"
    )
    summary_df = dr_folder.read_table("summary").select("arm", "ate", "blp_slope")
    return join_summary(outcomes_df, summary_df, ["arm"]).selectExpr(
        "arm",
        "row_id",
        "t",
        "y",
        "get(effects, arm - 1) AS effect",
        "mu0",
        "mu1",
        "e",
        "g",
        "ate",
        "blp_slope",
    )


def _analyze_study(
    spark: SparkSession,
    data_dir: str,
    experiment: str,
    config: AnalysisConfig,
    *,
    benchmark: bool = False,
) -> Analysis:
    """Analyse an experiment. Unlabelled rows are kept in the input so that the analysis reports them."""
    labels_df = table(spark, data_dir, f"{experiment}_labels")
    study_df = table(spark, data_dir, "study_features").join(
        labels_df, "row_id", "left"
    )
    if benchmark:
        study_df = study_df.join(
            table(spark, data_dir, "legacy_scores"), "row_id", "left"
        )
    return analyze(study_df, config, new_scratch_path(spark, "analysis"))


def _with_bundle_effects(analysis: Analysis) -> Analysis:
    """Return a copy of the analysis with each reloaded model's ``bundle_effect`` joined to its predictions."""
    bundle = Bundle.load(analysis.folder.spark, analysis.bundle_path)
    scores_df = score_rows(
        bundle, analysis.training.rows, ["row_id"], bundle.model_names
    )
    explode_expr = explode_records(
        {"model": text(name), "bundle_effect": f"cate_{name}"}
        for name in bundle.model_names
    )
    joined_df = analysis.predictions.join(
        scores_df.select("row_id", explode_expr), ["model", "row_id"]
    )
    return replace(analysis, predictions=joined_df)


def _with_qini(analysis: Analysis, *columns: str, where: str = "true") -> DataFrame:
    joined_df = join_summary(
        analysis.predictions.filter(where), analysis.metrics, ["model"], "left"
    )
    return joined_df.selectExpr(
        "model", "row_id", "t", "y", *columns, "qini", _is_champion_expr(analysis)
    )


def _get_metrics_per_model(analysis: Analysis) -> DataFrame:
    """Return metrics for every model and the benchmark, with nulls where no rows were evaluated."""
    models_df = local_table(
        analysis.folder.spark,
        ((name,) for name in [*analysis.models, BENCHMARK]),
        "model STRING",
    )
    return models_df.join(analysis.metrics, "model", "left")


def _is_champion_expr(analysis: Analysis) -> str:
    return f"model = {text(analysis.champion)} AS is_champion"
