import datetime
import math
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql.types import StructType

from liftscope.operators import combining, dictionary, schema
from liftscope.operators.experiment_checks import require_labels
from liftscope.operators.preprocessing import Preprocessor, fill_values
from liftscope.plans.prepare import PrepareConfig, Prepared, prepare
from liftscope.queries.profiling import profile_columns_approx
from liftscope.sources.outputs import Folder
from tests.support import assert_same_rows, data_dir, values

CONFIG = PrepareConfig(
    targets=("BOUGHT",),
    treatment="Mailed",
    target_labels={"J": 1},
    treatment_labels={"J": 1, "N": 0},
)


@pytest.fixture
def mixed(table):
    rows = [
        (0, 1.0, 10, "a"),
        (1, 2.0, 20, "b"),
        (2, 3.0, 30, "a"),
        (3, None, 40, None),
        (4, 5.0, 50, "c"),
    ]
    return table(rows, "row_id BIGINT, num1 DOUBLE, num2 BIGINT, cat1 STRING")


@pytest.fixture
def raw(table):
    rows = [
        (0, 0, 7, "J", "J", 0.5, "1.5", 3),
        (1, 0, 7, "N", "N", 0.1, "x", 4),
        (2, 1, 8, "N", "2", None, "4", 3),
    ]
    ddl = "row_id BIGINT, file_index INT, id INT, mailed STRING, bought STRING, s DOUBLE, `a.b c` STRING, code INT"
    return table(rows, ddl)


@pytest.mark.parametrize(
    ("method", "fill"),
    [("mean", 2.75), ("median", 2.5), ("zero", 0), ("mode", 1), ("max", 5)],
)
def test_fill_methods(mixed, method, fill):
    assert fill_values(mixed, ["num1"], method) == {"num1": fill}


def test_fill_value_is_none_when_statistic_is_undefined(table):
    df = table(
        [(0, math.inf, None), (1, -math.inf, math.nan)],
        "row_id BIGINT, a DOUBLE, b DOUBLE",
    )
    assert fill_values(df, ["a", "b"], "mean") == {"a": None, "b": None}


def test_saved_preprocessor_handles_schema_drift(spark, table, mixed, tmp_path):
    folder = Folder(spark, str(tmp_path))
    Preprocessor.fit(mixed, ["num1", "num2", "cat1"], fill_method="mean").save(folder)
    drifted_df = table(
        [(0, "c", "7"), (1, "new", "n/a"), (2, None, None)],
        "row_id BIGINT, CAT1 STRING, num1 STRING",
    )
    encoded_df = Preprocessor.load(folder).transform(drifted_df, ["row_id"])
    assert values(encoded_df, "num1", "num2", "cat1") == [
        (7, 30, 3),
        (2.75, 30, -1),
        (2.75, 30, 2),
    ]


def test_date_features_are_rejected(table):
    with pytest.raises(TypeError, match="'day' is a date"):
        Preprocessor.fit(
            table([(0, datetime.date(2024, 1, 1))], "row_id BIGINT, day DATE"), ["day"]
        )


def test_conform_returns_null_for_lossy_casts_and_is_idempotent(table):
    texts = ["51.0", "37.5", " 9007199254740993", "3000000000", "1e2", "0x1"]
    df = table(
        [(i, text, text) for i, text in enumerate(texts)],
        "row_id BIGINT, small STRING, large STRING",
    )
    target_schema = StructType.fromDDL("small INT, large BIGINT")
    conformed_df = schema.conform(df, target_schema, ["row_id"])
    assert values(conformed_df, "small") == [51, None, None, None, 100, None]
    assert values(conformed_df, "large") == [
        51,
        None,
        9007199254740993,
        3000000000,
        100,
        None,
    ]
    assert_same_rows(
        schema.conform(conformed_df, target_schema, ["row_id"]), conformed_df
    )


def test_downcast_type_bounds_are_inclusive(table):
    df = table(
        [(-128, 128, 1e39, 0.5, None), (127, 0, 0.0, math.nan, None)],
        "a BIGINT, b INT, c DOUBLE, d DOUBLE, e INT",
    )
    actual = schema.get_downcast_types(schema.narrowest_types(df))
    assert actual == {
        "a": "tinyint",
        "b": "smallint",
        "c": "double",
        "d": "float",
        "e": "int",
    }


def test_prepare_with_all_default_features(raw, tmp_path):
    config = replace(
        CONFIG,
        id_column="ID",
        score="s",
        score_as_feature=True,
        categorical=("CODE",),
        narrow_types=True,
    )
    prepared = prepare(raw, replace(config, evaluation_file=9), str(tmp_path))
    assert prepared.table.dtypes[-3:] == [
        ("a.b c", "float"),
        ("code", "tinyint"),
        ("hist_score_feature", "float"),
    ]
    assert values(prepared.table, "t", "y", "is_eval", "`a.b c`") == [
        (1, 1, None, 1.5),
        (0, 1, None, 4.0),
    ]
    assert values(
        prepared.folder.read_table("files"),
        "treated_share",
        "n_repeats",
        by="file_index",
    ) == [(0.5, 1), (0, 0)]


def test_rerun_overwrites_outputs(spark, raw, tmp_path):
    prepare(raw, replace(CONFIG, features=("code",)), str(tmp_path))
    prepare(
        raw, replace(CONFIG, features=("S",)), str(tmp_path), evaluation=raw.drop("s")
    )
    loaded = Prepared.load(spark, str(tmp_path))
    assert loaded.preprocessor.schema.names == ["s"]
    assert loaded.table.schema == loaded.evaluation.schema
    assert PrepareConfig.from_dict(loaded.folder.read_json("config")).features == ("S",)


def test_missing_columns_fail_before_writing_output(raw, tmp_path):
    with pytest.raises(ValueError, match="customer"):
        prepare(raw, replace(CONFIG, id_column="customer"), str(tmp_path))
    with pytest.raises(ValueError, match="BOUGHT"):
        prepare(raw, CONFIG, str(tmp_path), evaluation=raw.drop("bought"))
    assert not list(tmp_path.iterdir())


def test_selects_features_from_generated_data_dictionary(raw):
    entries = dictionary.build_dictionary(
        raw, ["BOUGHT"], "mailed", "s", ["row_id", "file_index", "id"], 1
    )
    assert dictionary.select_features(entries, raw.columns) == (
        ["a.b c", "code"],
        ["a.b c"],
    )
    with pytest.raises(ValueError, match="level"):
        dictionary.select_features(entries.drop("feature_level"), raw.columns)


def test_single_file_is_not_relabelled(table):
    df = table([(0, 0), (0, 1)], "file_index INT, t INT")
    assert_same_rows(combining.treated_only(df), df)


def test_treatment_rate_gap_of_exactly_five_points_is_balanced(table):
    df = table(
        [(file, int(i < 10 + file)) for file in (0, 1) for i in range(20)],
        "file_index INT, t INT",
    )
    assert values(combining.balance_quotas(df), "quota", by="file_index") == [10, 11]


def test_score_and_mask_are_optional_when_aligning(table, mixed):
    aligned_df = combining.align_inputs(
        mixed.where("row_id > 2"),
        table([(3, 1, 0), (9, 1, 0)], "row_id BIGINT, t INT, y INT"),
    )
    assert values(aligned_df, "status", "n_missing") == [
        ("ok", 2),
        ("no_labels", 0),
        ("no_features", None),
    ]
    assert aligned_df.where("is_eval OR has_score OR hist_score != 0").isEmpty()


def test_require_labels_reports_invalid_values(table):
    df = table([("J",), ("0.5",), ("0.5",), ("2",)], "mailed STRING")
    require_labels(df.where("mailed != '0.5'"), "mailed", "discrete", {"J": 1})
    with pytest.raises(
        ValueError, match=r"'mailed' is not binary: '0.5' \(2 rows\), '2'"
    ):
        require_labels(df, "mailed", "binary", {"J": 1})


def test_approximate_profile_is_within_error_bounds(spark):
    extract = pd.read_parquet(f"{data_dir('sf0.01')}/campaign_extracts.parquet")
    for profile in profile_columns_approx(spark, data_dir("sf0.01")).collect():
        non_null = extract[profile.column_name].dropna()
        assert profile.n_missing == profile.n_rows - len(non_null)
        assert abs(profile.n_unique - non_null.nunique()) <= max(
            2, 0.05 * non_null.nunique()
        )
        if profile.median_value is not None:
            assert (
                max(
                    (non_null < profile.median_value).mean(),
                    (non_null > profile.median_value).mean(),
                )
                <= 0.51
            )
