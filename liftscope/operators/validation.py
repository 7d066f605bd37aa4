"""Doubly robust tests of whether scores predict the treatment effect.

The tests compare a score with ``g``, the row's doubly robust outcome. Group boundaries come from
the in-sample ``train_score``, so that they are not chosen on the scores under test. The rows are
aggregated once into a few moments per bin between adjacent boundaries; calibration, curves, confidence
bands and policy values are all derived from that small table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from liftscope.functions.effects import dr_outcome
from liftscope.functions.labels import has_labels
from liftscope.functions.sql import (
    explode_records,
    count_below,
    derive,
    aliased_columns,
    over,
    text,
)
from liftscope.functions.statistics import (
    DEFAULT_SEED,
    normal_two_sided_p,
    residual_sum_of_squares,
)
from liftscope.functions.values import all_finite, finite_or, is_finite
from liftscope.operators.bootstrap import critical_values
from liftscope.operators.curves import BY_MODEL
from liftscope.operators.diagnostics import repair_scores
from liftscope.operators.quantiles import order_statistics
from liftscope.runtime import join_summary, hold, materialize

# The curves are evaluated at every integer percentage treated in this inclusive range.
FIRST_PCT, LAST_PCT = 5, 95
Z_SCORE_95 = "1.96D"

# Lower and upper bound expressions for a policy value: pointwise, or uniform over the curve (two- or one-sided).
CONFIDENCE_INTERVALS = {
    "normal": (f"qini - {Z_SCORE_95} * qini_err", f"qini + {Z_SCORE_95} * qini_err"),
    "uniform_two_sided": (
        "qini - critical_two * qini_err",
        "qini + critical_two * qini_err",
    ),
    "uniform_one_sided": ("qini - critical_one * qini_err", "qini"),
}


def with_dr_outcome(rows: DataFrame) -> DataFrame:
    """Filter to labelled rows with finite ``mu0``, ``mu1`` and ``propensity``; add the doubly robust outcome ``g``."""
    valid_rows = rows.filter(
        f"{has_labels()} AND {all_finite('mu0', 'mu1', 'propensity')}"
    )
    return derive(valid_rows, g=dr_outcome("mu0", "mu1", "propensity"))


class EffectValidation:
    """Doubly robust tests on rows ``(group..., row_id, score, train_score, g)``, with cached intermediate results.

    Non-finite scores are replaced, and a non-finite ``train_score`` falls back to the row's score.
    """

    def __init__(
        self,
        rows: DataFrame,
        group: Sequence[str] = BY_MODEL,
        calibration_groups: int = 10,
    ):
        self.group = list(group)
        self.calibration_groups = calibration_groups
        materialized = materialize(
            rows.select(*group, "row_id", "score", "train_score", "g")
        )
        group_sizes = materialized.groupBy(*group).agg(
            *aliased_columns(
                n="count(*)",
                infinite=f"count_if(NOT {is_finite('score')} AND NOT isnan(score) AND score != 0)",
            )
        )
        self._largest, n_infinite = group_sizes.selectExpr(
            "coalesce(max(n), 0)", "sum(infinite)"
        ).first()
        if n_infinite:
            repaired = repair_scores(materialized, group, at_most=self._largest)
        else:
            repaired = derive(materialized, score=finite_or("score", "0D"))
        self.rows = derive(repaired, train_score=finite_or("train_score", "score"))

    def best_linear_predictor(self) -> DataFrame:
        """Return the OLS fit of ``g`` on the score. A slope near 1 means well-scaled effects; 0 means no signal."""
        return self._line.drop("ate")

    def calibration(self) -> DataFrame:
        """Compare predicted and doubly robust effects per score group, with R-squared relative to a constant effect."""
        group_stats = self._cells.groupBy(*self.group, "group_no").agg(
            *aliased_columns(
                n_rows="sum(n_cell)",
                row_share="sum(n_cell) / max(n)",
                mean_score="sum(n_cell * mean_score) / sum(n_cell)",
                mean_g="max(ate) + sum(d_sum) / sum(n_cell)",
                std_err=f"sqrt({residual_sum_of_squares('sum(d_squares)', 'pow(sum(d_sum), 2) / sum(n_cell)')}) / sum(n_cell)",
                from_ate="abs(sum(d_sum)) / sum(n_cell)",
            )
        )
        window = over(self.group)
        calibration_error = f"sum(row_share * abs(mean_g - mean_score)) {window}"
        baseline_error = f"sum(row_share * from_ate) {window}"
        r_squared = f"IF(count(*) {window} > 1, 1 - try_divide({calibration_error}, {baseline_error}), NULL)"
        return derive(group_stats, r_squared=r_squared).drop("from_ate")

    def curves(self) -> DataFrame:
        """Compute ``toc`` (top group's effect minus the ATE) and ``qini`` (``toc * top_share``) per percentage treated."""
        is_targeted = "enters_at <= treated_pct"
        points = (
            self._cells.selectExpr(
                "*", f"explode(sequence({FIRST_PCT}, {LAST_PCT})) AS treated_pct"
            )
            .groupBy(*self.group, "n", "treated_pct")
            .agg(
                *aliased_columns(
                    s=f"sum(IF({is_targeted}, n_cell, 0)) / n",
                    gain=f"sum(IF({is_targeted}, d_sum, 0D)) / n",
                    inside=f"sum(IF({is_targeted}, d_squares, 0D)) / n",
                    outside=f"sum(IF({is_targeted}, 0D, d_squares)) / n",
                )
            )
        )
        std_err = f"sqrt({residual_sum_of_squares('(pow(1 - s, 2) * inside + pow(s, 2) * outside)', 'pow(gain, 2)')} / n)"
        curve_exprs = {
            "toc": "gain / s",
            "toc_err": f"{std_err} / s",
            "qini": "gain",
            "qini_err": std_err,
        }
        return points.select(
            *self.group,
            "treated_pct",
            *aliased_columns(
                top_share="s",
                **{
                    name: f"IF(s IN (0, 1), 0D, {expr})"
                    for name, expr in curve_exprs.items()
                },
            ),
        )

    def uniform_bands(
        self, replicates: int = 1000, seed: int = DEFAULT_SEED
    ) -> DataFrame:
        """Return the Qini and TOC curves with 95% uniform confidence bands over all percentages."""
        unpivot_expr = explode_records(
            {"curve": text(name), "estimate": name, "std_err": f"{name}_err"}
            for name in ("qini", "toc")
        )
        unpivoted = self._curves_with_critical_values(replicates, seed).select(
            "*", unpivot_expr
        )
        return unpivoted.selectExpr(
            *self.group,
            "curve",
            "treated_pct",
            "estimate",
            "std_err",
            "critical_two",
            "critical_one",
            "estimate - critical_two * std_err AS lower_two",
            "estimate + critical_two * std_err AS upper_two",
            "estimate - critical_one * std_err AS lower_one",
        )

    def policy_values(
        self, interval: str = "normal", replicates: int = 1000, seed: int = DEFAULT_SEED
    ) -> DataFrame:
        """Compute the gain over random targeting from treating the top 10, 20, ..., 90 percent.

        ``interval`` must be a key of ``CONFIDENCE_INTERVALS``.
        """
        if interval not in CONFIDENCE_INTERVALS:
            raise ValueError(
                f"Unknown interval {interval!r}; choose from {sorted(CONFIDENCE_INTERVALS)}"
            )
        lower, upper = CONFIDENCE_INTERVALS[interval]
        curves = (
            self.curves()
            if interval == "normal"
            else self._curves_with_critical_values(replicates, seed)
        )
        return curves.filter(
            "treated_pct IN (10, 20, 30, 40, 50, 60, 70, 80, 90)"
        ).select(
            *self.group,
            "treated_pct",
            *aliased_columns(
                policy_value="round(qini, 6)",
                lower_bound=f"round({lower}, 6)",
                upper_bound=f"round({upper}, 6)",
            ),
        )

    def summary(self) -> DataFrame:
        """Summarise all tests in one row per group."""
        blp = self._line.select(
            *self.group,
            "n_rows",
            "ate",
            *aliased_columns(
                blp_slope="slope", blp_std_err="std_err", blp_p_value="p_value"
            ),
        )
        calibration = (
            self.calibration()
            .groupBy(*self.group)
            .agg(*aliased_columns(calibration_r_squared="max(r_squared)"))
        )
        points = self.curves().filter(f"treated_pct < {LAST_PCT}")
        areas = points.groupBy(*self.group).agg(
            *aliased_columns(autoc="0.01D * sum(toc)", qini_area="0.01D * sum(qini)")
        )
        return blp.join(calibration, self.group).join(areas, self.group)

    @cached_property
    def _line(self) -> DataFrame:
        moments = self.rows.groupBy(*self.group).agg(
            *aliased_columns(
                n_rows="count(*)",
                ate="avg(g)",
                mean_score="avg(score)",
                sxx="IF(count(*) >= 3 AND min(score) < max(score), regr_sxx(g, score), NULL)",
                sxy="regr_sxy(g, score)",
                syy="regr_syy(g, score)",
            )
        )
        fitted = derive(
            moments,
            slope="try_divide(sxy, sxx)",
            intercept="ate - slope * mean_score",
            std_err=f"sqrt(try_divide({residual_sum_of_squares('syy', 'slope * sxy')}, (n_rows - 2) * sxx))",
            z="try_divide(slope, std_err)",
        )
        return derive(fitted, p=normal_two_sided_p("z")).selectExpr(
            *self.group,
            "n_rows",
            "ate",
            "slope",
            "intercept",
            "std_err",
            "IF(p < 1e-12D, 0D, p) AS p_value",
        )

    @cached_property
    def _cells(self) -> DataFrame:
        """Moments of ``d = g - ate`` per calibration group and first percentage at which a row is treated."""
        n_cuts = self.calibration_groups - 1
        n_points = LAST_PCT - FIRST_PCT + 1
        group_ranks = f"transform(sequence(1, {n_cuts}), j -> (j * n + {n_cuts}) DIV {self.calibration_groups})"
        curve_ranks = f"transform(sequence({LAST_PCT}, {FIRST_PCT}), p -> n + 1 - (p * n + 99) DIV 100)"
        cut_points = order_statistics(
            self.rows,
            self.group,
            "train_score",
            f"concat({group_ranks}, {curve_ranks})",
            at_most=self._largest,
        ).selectExpr(
            *self.group,
            f"slice(picked, 1, {n_cuts}) AS group_cuts",
            f"slice(picked, {n_cuts + 1}, {n_points}) AS curve_cuts",
        )
        bin_cols = aliased_columns(
            group_no=f"1 + {count_below('group_cuts', 'score', n_cuts)}",
            enters_at=f"{LAST_PCT + 1} - {count_below('curve_cuts', 'score', n_points, inclusive=True)}",
        )
        bin_stats = (
            join_summary(self.rows, cut_points, self.group)
            .groupBy(*self.group, *bin_cols)
            .agg(
                *aliased_columns(
                    n_cell="count(*)",
                    mean_score="avg(score)",
                    mean_g="avg(g)",
                    variance="var_pop(g)",
                )
            )
        )
        window = over(self.group)
        bin_stats = derive(
            bin_stats,
            n=f"sum(n_cell) {window}",
            ate=f"sum(n_cell * mean_g) {window} / sum(n_cell) {window}",
        )
        centred = derive(
            bin_stats,
            d_sum="n_cell * (mean_g - ate)",
            d_squares="n_cell * (variance + pow(mean_g - ate, 2))",
        )
        return hold(centred.drop("mean_g", "variance"))

    def _curves_with_critical_values(self, replicates: int, seed: int) -> DataFrame:
        moments_by_pct = self._cells.groupBy(*self.group, "enters_at").agg(
            *aliased_columns(
                n_cell="sum(n_cell)", d_sum="sum(d_sum)", d_squares="sum(d_squares)"
            )
        )
        return self.curves().join(
            critical_values(moments_by_pct, self.group, replicates, seed), self.group
        )


def compare_policy_values(
    policy_values: DataFrame, baseline: DataFrame | str
) -> DataFrame:
    """Compare policy values with a baseline, given as a model name or a separate DataFrame."""
    if isinstance(baseline, str):
        name = baseline
        baseline = policy_values.filter(f"model = {text(baseline)}")
        if baseline.isEmpty():
            raise ValueError(f"The baseline {name!r} is not among the models.")
    joined = join_summary(
        policy_values,
        baseline.selectExpr("treated_pct", "policy_value AS baseline_value"),
        ["treated_pct"],
    )
    return joined.selectExpr(
        "model",
        "treated_pct",
        "policy_value",
        "baseline_value",
        "round(policy_value - baseline_value, 6) AS difference",
    )
