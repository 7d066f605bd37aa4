import dataclasses

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel

from liftscope.functions.sql import derive
from liftscope.learning.effect_learners import (
    ALL_LEARNERS,
    CausalForest,
    DRLearner,
    LinearDML,
    NonparametricDML,
    TLearner,
    fit_learners,
)
from liftscope.learning.estimator import EffectEstimator
from liftscope.learning.training import ALL_ROWS, TrainingSet
from tests.support import SYNTHETIC_FEATURES, assert_same_rows, to_pandas, values


def collect_out_of_fold_effects(training: TrainingSet):
    fits = fit_learners(training, ALL_LEARNERS, training.fold_scopes)
    columns = (fit.out_of_fold()[0].alias(fit.learner.kind) for fit in fits)
    return (
        to_pandas(training.rows.select("row_id", "fold", *columns))
        .set_index("row_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def effects(training):
    return collect_out_of_fold_effects(training)


def test_out_of_fold_effects_have_no_label_leakage(training, effects):
    flipped = dataclasses.replace(
        training,
        rows=derive(training.rows, y="IF(fold = 0, 1 - y, y)", t="IF(fold = 0, 1, t)"),
    )
    abs_diff = (
        (collect_out_of_fold_effects(flipped) - effects).drop(columns="fold").abs()
    )
    assert (abs_diff[effects.fold == 0] < 1e-12).all(axis=None)
    assert (abs_diff[effects.fold != 0].mean() > 0.02).all()


def test_control_model_ignores_treated_outcomes(training):
    altered = dataclasses.replace(
        training, rows=derive(training.rows, y="IF(t = 1, 0, y)")
    )
    before, after = (
        fit_learners(dataset, [TLearner()])[0].nuisances[ALL_ROWS].parts[0]
        for dataset in (training, altered)
    )
    assert before.to_dict() == after.to_dict()


def test_estimates_separate_effect_per_treatment_arm(experiment):
    multi_arm_df = derive(experiment, t="IF(t = 0 AND pmod(hash(row_id), 2) = 0, 2, t)")
    training = TrainingSet.build(multi_arm_df, SYNTHETIC_FEATURES, groups=3, folds=3)
    *nonparametric_fits, linear_fit = fit_learners(
        training, [DRLearner(), NonparametricDML(), CausalForest(), LinearDML()]
    )
    for fit in nonparametric_fits:
        effects_df = training.rows.where("price > 60").select(
            training.in_sample(fit.final).alias("effects")
        )
        assert np.vstack(to_pandas(effects_df).effects).mean(axis=0) == pytest.approx(
            [0.3375, 0], abs=0.04
        )
    with pytest.raises(ValueError, match="only one treatment"):
        fit_learners(training, [TLearner()])

    staged, terms = linear_fit.learner.staged(
        training, [ALL_ROWS], linear_fit.nuisances
    )
    scored_df = staged.with_outputs("effects", linear_fit.final).rows
    pdf = to_pandas(
        derive(scored_df, **terms[ALL_ROWS, 1], t_res_2=terms[ALL_ROWS, 2]["t_res"])
    )
    is_missing = ~np.isfinite(pdf.noise)
    x = np.column_stack(
        [
            pdf.price,
            pdf.wealth,
            pdf.noise.mask(is_missing, 0),
            is_missing,
            pd.get_dummies(pdf.region.fillna("")),
        ]
    )
    joint_coefs = np.linalg.lstsq(
        np.hstack([x * pdf[[name]].to_numpy() for name in ("t_res", "t_res_2")]),
        pdf.y_res,
    )[0]
    assert np.vstack(pdf.effects) == pytest.approx(
        x @ joint_coefs.reshape(2, -1).T, abs=1e-8
    )


def test_pipeline_stage_is_partitioning_invariant_and_can_be_saved(
    experiment, table, tmp_path
):
    pipeline = Pipeline(stages=[EffectEstimator(DRLearner(), SYNTHETIC_FEATURES)])
    model = pipeline.fit(experiment)
    pipeline.fit(experiment.repartition(5, "wealth")).save(str(tmp_path / "model"))
    assert_same_rows(
        PipelineModel.load(str(tmp_path / "model")).transform(experiment),
        model.transform(experiment),
    )

    schema_drift_df = table(
        [(0, "90", "moon"), (1, "n/a", None), (2, "1e400", "")],
        "row_id BIGINT, PRICE STRING, region STRING",
    )
    predictions = np.array(values(model.transform(schema_drift_df), "effects"))
    assert np.isfinite(predictions).all() and predictions[0] > 0.2


def test_labels_cannot_be_features(experiment):
    with pytest.raises(ValueError, match="reserved"):
        TrainingSet.build(experiment, ["price", "y"])
