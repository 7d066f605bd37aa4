"""Report tables for reviewing an analysis: metrics, doubly robust tests and chart data."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from liftscope.functions.labels import benchmark_score, has_labels
from liftscope.functions.sql import derive, aliased_columns
from liftscope.learning.nuisance import dr_outcomes
from liftscope.operators import (
    comparison,
    curves,
    diagnostics,
    experiment_checks,
    policy,
)
from liftscope.operators.metrics import benchmark_rows, unpivot_metrics, uplift_metrics
from liftscope.operators.validation import EffectValidation, compare_policy_values
from liftscope.plans.config import AnalysisConfig
from liftscope.plans.study import Study
from liftscope.runtime import hold, materialize
from liftscope.sources.outputs import Folder
from liftscope.sources.predictions import export_predictions

logger = logging.getLogger(__name__)

CHART_POINTS = 200

# Warn above this fraction of rows with invalid labels, which suggests an incorrect label mapping or group count.
MAX_QUIET_SHARE = 0.05


def write_evaluation_report(
    scores_df: DataFrame,
    summary: DataFrame,
    folder: Folder,
    group_columns: Sequence[str] = curves.BY_MODEL,
    folds: int = 5,
    **extra_tables: Callable[[], DataFrame],
) -> dict[str, DataFrame]:
    """Write ranking curves, metrics, a leaderboard and diagnostics for scored rows, and warn about degenerate effects.

    If ``hist_score`` is present, also write its Qini curve and each model's gain over it, computed on that
    model's rows with a finite ``hist_score``.
    """
    scores_df = materialize(scores_df)
    tables = {
        "summary": summary,
        "leaderboard": partial(comparison.leaderboard, summary),
        "effect_diagnostics": partial(
            diagnostics.effect_diagnostics, scores_df, group_columns, folds
        ),
        "effect_histogram": partial(
            diagnostics.effect_histogram, scores_df, group_columns
        ),
        "uplift_curve": partial(
            curves.uplift_curve, scores_df, group_columns, points=CHART_POINTS
        ),
        "uplift_by_percentile": partial(
            curves.uplift_by_percentile, scores_df, group_columns
        ),
        "qini_curve": partial(curves.qini_curve, scores_df, group_columns),
        "treatment_balance_curve": partial(
            curves.treatment_balance_curve, scores_df, group_columns
        ),
    }
    if "hist_score" in scores_df.columns:
        tables["historical_qini_curve"] = partial(
            curves.qini_curve, derive(scores_df, score="hist_score"), group_columns
        )
        tables["qini_gain"] = partial(curves.qini_gain, scores_df, group_columns)
    written_tables = folder.write_tables(**tables, **extra_tables)
    warn_of_flat_effects(written_tables["effect_diagnostics"], group_columns)
    return written_tables


def warn_of_flat_effects(
    diagnostics_df: DataFrame, group_columns: Sequence[str] = curves.BY_MODEL
) -> None:
    """Log a warning for each model with all-zero, collapsed or coarse effects, as it may still have the best metric."""
    for *group_key, status in sorted(
        diagnostics_df.filter("status != 'fine'")
        .select(*group_columns, "status")
        .collect()
    ):
        logger.warning(
            "The effects of %s are %s.",
            ", arm ".join(map(str, group_key)),
            status.replace("_", " "),
        )


@dataclass(frozen=True)
class StudyEvaluator:
    """Computes metrics and writes reports for a study's predictions."""

    study: Study
    config: AnalysisConfig

    @property
    def group(self) -> Sequence[str]:
        return curves.BY_MODEL if self.config.arms == 1 else policy.BY_ARM

    @property
    def has_benchmark(self) -> bool:
        return self.config.arms == 1 and "hist_score" in self.study.evaluated.columns

    @property
    def at_most(self) -> int | None:
        """An upper bound on the evaluation row count, or ``None`` if unknown."""
        return self.study.training.n_rows if self.study.unseen is None else None

    def scores(self, predictions_df: DataFrame, *, benchmark: bool = True) -> DataFrame:
        """Return the evaluation rows for each model and arm, with ``score`` and ``train_score`` columns."""
        per_arm_df = policy.one_vs_control(
            predictions_df.filter("is_eval"), self.config.arms
        )
        score_columns = aliased_columns(
            score="get(effects, arm - 1)", train_score="get(train_effects, arm - 1)"
        )
        scores_df = per_arm_df.select(
            "model", "arm", "row_id", "t", "y", *score_columns
        )
        if not (benchmark and self.has_benchmark):
            return scores_df
        benchmark_config = self.config.benchmark
        benchmark_df = benchmark_rows(
            self.study.evaluated,
            benchmark_config.name,
            benchmark_config.higher_is_better,
        )
        return scores_df.unionByName(derive(benchmark_df, arm="1", train_score="score"))

    def measure(
        self, predictions_df: DataFrame, *, benchmark: bool = True
    ) -> tuple[DataFrame, DataFrame]:
        """Return the six uplift metrics per model (and arm), and a long-format table of all champion selection metrics."""
        if self.config.arms == 1:
            metrics_df = hold(
                uplift_metrics(
                    self.scores(predictions_df, benchmark=benchmark),
                    at_most=self.at_most,
                )
            )
            return metrics_df, unpivot_metrics(metrics_df)
        evaluation_df = predictions_df.filter("is_eval")
        metrics_df = hold(
            policy.arm_metrics(evaluation_df, self.config.arms, self.at_most)
        )
        return metrics_df, hold(
            policy.multi_arm_summary(metrics_df, evaluation_df, self.config.arms)
        )

    def write_input_checks(self, df: DataFrame, folder: Folder) -> None:
        """Write row counts by label status, and warn about frequent invalid labels or shift in external evaluation data."""
        status_expr = f"""CASE WHEN {has_labels(self.config.groups)} THEN 'used'
                          WHEN t IS NULL AND y IS NULL THEN 'no_labels' ELSE 'bad_labels' END"""
        counts_df = hold(
            df.groupBy(*aliased_columns(status=status_expr)).agg(
                *aliased_columns(n_rows="count(*)")
            )
        )
        folder.write_table("row_counts", counts_df)
        counts_by_status = dict(counts_df.collect())
        if counts_by_status.get("bad_labels", 0) > MAX_QUIET_SHARE * sum(
            counts_by_status.values()
        ):
            logger.warning(
                "Many rows have labels that do not fit %d groups: %s",
                self.config.groups,
                counts_by_status,
            )
        if self.config.validation == "external":
            shift_df = experiment_checks.train_eval_shift(
                self.study.training.rows, self.study.unseen
            )
            shift_stats = folder.write_table("shift", shift_df).first()
            if shift_stats.shifted:
                logger.warning(
                    "The evaluation rows differ from training: outcome gap %s, effect gap %s.",
                    shift_stats.rate_gap,
                    shift_stats.ate_gap,
                )

    def write_doubly_robust_tests(
        self, predictions_df: DataFrame, folder: Folder
    ) -> None:
        """Cross-fit the doubly robust outcomes once, and test every model and arm against them."""
        settings = self.config.doubly_robust
        study = self.study
        nuisance_rows = study.training.refolded(settings.folds, ["t"], study.unseen)
        outcomes_df = folder.write_table(
            "outcomes", dr_outcomes(nuisance_rows, settings.learner)
        )
        joined_df = self.scores(predictions_df).join(
            outcomes_df.select("arm", "row_id", "g"), ["arm", "row_id"]
        )
        validation = EffectValidation(joined_df, self.group)
        policy_values_df = validation.policy_values(
            settings.interval, seed=self.config.seed
        )
        written_tables = folder.write_tables(
            summary=validation.summary(),
            calibration=validation.calibration(),
            curves=validation.curves(),
            policy_values=policy_values_df,
        )
        if self.has_benchmark and not written_tables["policy_values"].isEmpty():
            comparison_df = compare_policy_values(
                written_tables["policy_values"], self.config.benchmark.name
            )
            folder.write_table("against_benchmark", comparison_df)

    def write_reports(
        self,
        predictions_df: DataFrame,
        summary: DataFrame,
        champion: str,
        folder: Folder,
    ) -> None:
        """Write the evaluation report, including the data summary and surrogate retention tables."""
        training = self.study.training
        evaluation_df = self.study.evaluated
        scores_df = self.scores(predictions_df, benchmark=False)
        if self.has_benchmark:
            benchmark_columns = aliased_columns(
                hist_score=benchmark_score(
                    "hist_score", self.config.benchmark.higher_is_better
                )
            )
            scores_df = scores_df.join(
                evaluation_df.select("row_id", *benchmark_columns), "row_id"
            )
        labels_df = training.rows.selectExpr("'training' AS experiment", "t", "y")
        labels_df = labels_df.union(evaluation_df.selectExpr("'evaluation'", "t", "y"))
        feature_counts = len(training.space.numeric), len(training.space.categorical)
        write_evaluation_report(
            scores_df,
            summary,
            folder,
            self.group,
            training.folds,
            data_summary=partial(
                experiment_checks.experiment_summary, labels_df, *feature_counts
            ),
            surrogate_retention=partial(
                comparison.surrogate_retention, summary, champion
            ),
        )

    def write_export(self, predictions_df: DataFrame, folder: Folder) -> None:
        """Export predictions for downstream teams, flattening each effect array into one column per arm."""
        arms = range(1, self.config.arms + 1)
        effect_exprs = {
            f"{name}_t{arm}": f"get({name}s, {arm - 1})"
            for name in ("effect", "train_effect")
            for arm in arms
        }
        export_df = policy.assign_treatment(predictions_df).select(
            "model",
            "row_id",
            "t",
            "y",
            *aliased_columns(**effect_exprs),
            "optimal_treatment",
        )
        export_predictions(
            export_df, folder, self.config.export.formats, self.config.export.max_rows
        )
