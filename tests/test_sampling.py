import math
from fractions import Fraction

import pytest

from liftscope.operators import sampling
from liftscope.queries import preparation
from liftscope.queries import sampling as queries
from tests.support import assert_same_rows, data_dir, to_pandas, values

LABELS_SCHEMA = "row_id BIGINT, t INT, y INT"


def test_samples_have_exact_sizes_and_no_row_id_bias(spark):
    pdf = to_pandas(queries.sample_rows(spark, data_dir("sf0.01")))
    assert (pdf.n_rows == len(pdf)).all()
    assert pdf.in_fraction.sum() == round(0.2 * len(pdf))
    assert pdf.in_cap.sum() == min(len(pdf), 10_000)
    below_median = pdf[pdf.in_fraction].row_id < pdf.row_id.median()
    assert abs(below_median.mean() - 0.5) < 4 * 0.5 / math.sqrt(len(below_median))


def test_stratified_quotas(spark):
    pdf = to_pandas(queries.sample_stratified(spark, data_dir("sf0.01")))
    n = len(pdf) // 2
    for (cap, _), group in pdf.groupby(["row_cap", "t"]):
        assert (
            group.picked.sum()
            == group.quota.iloc[0]
            == min(len(group), max(1, len(group) * int(cap) // n))
        )


def test_learner_samples(spark):
    pdf = to_pandas(queries.sample_for_learners(spark, data_dir("sf0.01")))
    sampled = pdf.pivot(index=["row_id", "t"], columns="sample_name", values="picked")
    n = len(sampled)
    min_arm_size = sampled.groupby(level="t").size().min()
    assert sampled[["s", "dr", "dml"]].sum().tolist() == [n // 4, n // 2, 3 * n // 4]
    assert (
        sampled.groupby(level="t")[["t", "x"]].sum()
        == [min_arm_size, min_arm_size // 2]
    ).all(axis=None)
    assert (sampled.shared == sampled[["x", "dr", "dml"]].any(axis=1)).all()


def test_folds_are_balanced_within_strata(spark, odd_dir):
    sizes = (
        to_pandas(queries.assign_folds(spark, odd_dir))
        .groupby(["t", "y", "fold"])
        .size()
        .unstack()
    )
    assert list(sizes.columns) == [0, 1, 2, 3, 4]
    assert (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()


@pytest.mark.parametrize(
    ("rare", "common", "folds"), [(3, 9, 3), (1, 9, 5), (1, 2, 3), (1, 0, 0)]
)
def test_small_strata_reduce_fold_count(table, rare, common, folds):
    pdf = to_pandas(
        sampling.assign_folds(
            table([(i, int(i < rare), 0) for i in range(rare + common)], LABELS_SCHEMA)
        )
    )
    assert sorted(set(pdf.fold)) == list(range(folds))
    assert pdf.fold.value_counts().nunique() <= 1


def test_holdout_is_proportional(spark, odd_dir):
    pdf = to_pandas(queries.split_holdout(spark, odd_dir))
    assert pdf.is_test.sum() == math.ceil(len(pdf) / 5)
    strata = pdf.groupby(["t", "y"]).is_test.agg(["sum", "size"])
    assert ((strata["sum"] - strata["size"] * pdf.is_test.mean()).abs() < 1).all()


def test_holdout_ignores_single_row_strata(table):
    df = table([(0, 0, 0), (1, 0, 1), (2, 1, 0), (3, 1, 1)], LABELS_SCHEMA)
    assert sorted(values(sampling.split_holdout(df), "is_test")) == [
        False,
        False,
        False,
        True,
    ]


def test_fold_assignment_is_independent_of_row_order_and_partitioning(
    experiment, request
):
    expected = (
        sampling.assign_balanced_folds(experiment, 5).select("row_id", "fold").toArrow()
    )
    request.getfixturevalue("sliced")
    assert_same_rows(
        sampling.assign_balanced_folds(experiment.repartition(5, "price"), 5).select(
            "row_id", "fold"
        ),
        expected,
    )


def test_duplicate_rows_get_unique_keys(table):
    df = table([(None, 5)] * 30 + [(5, None)], "a INT, b INT")
    keyed_df = sampling.with_row_keys(df)
    assert len(set(values(keyed_df, "row_id"))) == 31
    assert_same_rows(keyed_df.drop("row_id"), df)


def test_balancing_downsamples_treated_rows_to_exact_quotas(spark, odd_dir):
    pdf = to_pandas(preparation.prepare_balanced(spark, odd_dir))
    files = {
        index: (group, Fraction(int((group.t == 1).sum()), len(group)))
        for index, group in pdf.groupby("file_index")
    }
    min_rate = min(rate for _, rate in files.values())
    assert pdf.kept[pdf.t != 1].all() and not pdf.kept.all()
    for group, rate in files.values():
        n_treated = int((group.t == 1).sum())
        n_control = int((group.t == 0).sum())
        keep_all = n_control == 0 or rate - min_rate < Fraction(1, 100)
        quota = (
            n_treated
            if keep_all
            else min(
                n_treated, max(1, math.floor(min_rate / (1 - min_rate) * n_control))
            )
        )
        assert group.kept[group.t == 1].sum() == group.quota.iloc[0] == quota
