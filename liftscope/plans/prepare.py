"""Build an experiment table and its fitted preprocessor from the union of raw input files."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from liftscope.functions.labels import (
    binary_outcome,
    numeric_label,
    outcome_total,
    treatment_group,
)
from liftscope.functions.sql import derive, aliased_columns, quoted
from liftscope.functions.statistics import DEFAULT_SEED
from liftscope.functions.values import is_text, to_double
from liftscope.operators import combining, schema
from liftscope.operators.dictionary import select_features
from liftscope.operators.preprocessing import FILL_METHODS, Preprocessor
from liftscope.runtime import run_concurrently, hold, materialize
from liftscope.settings import Settings, require
from liftscope.sources.outputs import Folder, get_latest_version, publishing

logger = logging.getLogger(__name__)

# Non-feature columns of an experiment table.
METADATA_COLUMNS = ("row_id", "file_index", "t", "y", "is_eval", "hist_score")
SCORE_FEATURE = "hist_score_feature"


@dataclass(frozen=True)
class PrepareConfig(Settings):
    """Settings for building an experiment table from raw rows. Column names are case-insensitive.

    Labels: ``y`` is the sum of ``targets``, binarized if ``binary_target`` is set. The ``*_labels`` settings
    map strings such as ``J`` to numbers. ``score`` names a historical score column, stored as ``hist_score``.

    Features: taken from ``features`` if set, otherwise from the data dictionary's inputs, otherwise all
    columns that have no other role and are not ``excluded``. String columns are categorical unless they are
    listed in ``numeric`` or most of their values are numeric; ``categorical`` overrides both.

    Rows: with ``control_file``, only treated rows are kept, and those from that file form the control group.
    ``balance`` equalizes treatment rates across files, then rows are deduplicated on ``id_column``, keeping
    the first row per ID. Rows from ``evaluation_file`` are flagged with ``is_eval``.
    """

    targets: tuple[str, ...] = ("Y",)
    treatment: str = "T"
    target_labels: Mapping[str, float] = field(default_factory=dict)
    treatment_labels: Mapping[str, int] = field(default_factory=dict)
    binary_target: bool = True
    score: str | None = None
    score_as_feature: bool = False
    features: tuple[str, ...] | None = None
    excluded: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    fill_method: str | None = None
    narrow_types: bool = False
    control_file: int | None = None
    balance: bool = False
    id_column: str | None = None
    evaluation_file: int | None = None
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        require(self.targets, "At least one target is needed.")
        require(
            self.fill_method in (None, *FILL_METHODS),
            f"fill_method must be one of {FILL_METHODS}",
        )
        require(
            self.score or not self.score_as_feature, "score_as_feature needs a score."
        )
        leaked_labels = _lowercase_names(self.features or ()) & _lowercase_names(
            [*self.targets, self.treatment]
        )
        require(
            not leaked_labels, f"Labels cannot be features: {sorted(leaked_labels)}"
        )

    @property
    def required_columns(self) -> list[str]:
        """The columns that every raw file must have."""
        return [self.treatment, *self.targets, *filter(None, [self.id_column])]


@dataclass(frozen=True)
class Prepared:
    """The persisted outputs of :func:`prepare`."""

    folder: Folder
    table: DataFrame
    evaluation: DataFrame | None
    preprocessor: Preprocessor

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> Prepared:
        folder = get_latest_version(spark, output)
        evaluation = (
            folder.read_table("evaluation") if folder.has("evaluation") else None
        )
        return cls(
            folder,
            folder.read_table("experiment"),
            evaluation,
            Preprocessor.load(folder / "preprocessor"),
        )


def prepare(
    raw_df: DataFrame,
    config: PrepareConfig,
    output: str,
    *,
    evaluation: DataFrame | None = None,
    dictionary: DataFrame | None = None,
) -> Prepared:
    """Build and publish the experiment table and its preprocessor.

    Input rows must have a ``file_index`` and a unique ``row_id`` that follows input order. Separate
    ``evaluation`` rows are labelled and deduplicated the same way, but are never balanced and do not
    affect category encodings or imputation values.
    """
    spark = raw_df.sparkSession
    features, categorical = _choose_features(raw_df, config, dictionary)
    labelled_df = label_rows(raw_df, config, features)
    if evaluation is not None:
        evaluation = _deduplicate_rows(
            label_rows(evaluation, config, features), config, ["row_id"]
        )
    if config.score_as_feature:
        features.append(SCORE_FEATURE)
    order_by = (
        ["row_id"]
        if config.control_file is None
        else [f"file_index != {config.control_file}", "row_id"]
    )

    with publishing(spark, output) as folder:
        df, file_stats_df = _select_rows(labelled_df, config, order_by, folder)
        n_rows = file_stats_df.selectExpr("coalesce(sum(n_kept), 0)").first()[0]
        df = schema.parse_columns(
            df, _find_numeric_string_columns(df, features, categorical, config)
        )
        preprocessor = Preprocessor.fit(
            df, features, categorical, config.fill_method, order_by, n_rows
        )
        tables = {"experiment": preprocessor.transform(df, _get_metadata_columns(df))}
        if evaluation is not None:
            evaluation_df = derive(evaluation, is_eval="CAST(NULL AS BOOLEAN)")
            tables["evaluation"] = preprocessor.transform(
                evaluation_df, _get_metadata_columns(df)
            )
        if config.narrow_types:
            tables = _downcast_tables(tables, features)
        written_tables, _ = run_concurrently(
            spark,
            [
                lambda: folder.write_tables(**tables, files=file_stats_df),
                lambda: preprocessor.save(folder / "preprocessor"),
            ],
        )
        folder.write_json("schema", tables["experiment"].schema.jsonValue())
        folder.write_json("config", config.to_dict())
    return Prepared(
        folder,
        written_tables["experiment"],
        written_tables.get("evaluation"),
        preprocessor,
    )


def label_rows(
    raw_df: DataFrame, config: PrepareConfig, features: Sequence[str] = ()
) -> DataFrame:
    """Derive the ``t`` and ``y`` labels and select the available features. Fail fast if a required column is missing."""
    required_columns = ["row_id", "file_index", *config.required_columns]
    fields = {name: schema.find_field(raw_df.schema, name) for name in required_columns}
    missing_columns = [
        name for name, schema_field in fields.items() if schema_field is None
    ]
    require(
        not missing_columns,
        f"Required columns are absent: {missing_columns}; the input has {raw_df.columns}",
    )

    targets = [
        numeric_label(quoted(name), fields[name].dataType, config.target_labels)
        for name in config.targets
    ]
    columns = {
        "t": treatment_group(
            quoted(config.treatment),
            fields[config.treatment].dataType,
            config.treatment_labels,
        ),
        "y": (
            binary_outcome(targets) if config.binary_target else outcome_total(targets)
        ),
    }
    if config.score:
        score_field = schema.find_field(raw_df.schema, config.score)
        columns["hist_score"] = (
            to_double(quoted(score_field.name), score_field.dataType)
            if score_field
            else "CAST(NULL AS DOUBLE)"
        )
        if config.score_as_feature:
            columns[SCORE_FEATURE] = columns["hist_score"]
    if config.id_column:
        columns["_identity"] = quoted(config.id_column)
    available_features = (
        quoted(name) for name in features if schema.find_field(raw_df.schema, name)
    )
    return raw_df.select(
        "row_id", "file_index", *aliased_columns(**columns), *available_features
    )


def _choose_features(
    raw_df: DataFrame, config: PrepareConfig, dictionary: DataFrame | None
) -> tuple[list[str], list[str]]:
    """Return the features and the subset declared categorical, using the input's casing. Skip missing columns."""
    column_lookup = {
        name.lower(): name
        for name in raw_df.columns
        if name.lower() not in METADATA_COLUMNS
    }
    non_feature_columns = _lowercase_names(
        filter(None, [*config.required_columns, config.score, *config.excluded])
    )
    features, nominal = [
        name for key, name in column_lookup.items() if key not in non_feature_columns
    ], []
    if config.features is not None:
        features = [
            column_lookup[key]
            for key in dict.fromkeys(map(str.lower, config.features))
            if key in column_lookup
        ]
        if missing_features := _lowercase_names(config.features) - column_lookup.keys():
            logger.warning(
                "Skipping features that the input lacks: %s", sorted(missing_features)
            )
    elif dictionary is not None:
        features, nominal = select_features(dictionary, features)
    declared_categorical = _lowercase_names(config.categorical or nominal)
    return features, [name for name in features if name.lower() in declared_categorical]


def _select_rows(
    labelled_df: DataFrame,
    config: PrepareConfig,
    order_by: Sequence[str],
    folder: Folder,
) -> tuple[DataFrame, DataFrame]:
    """Filter, balance and deduplicate rows as configured; return them with per-file treatment rates and row counts."""
    file_stats_df = combining.source_balance(labelled_df)
    df = (
        labelled_df
        if config.control_file is None
        else combining.treated_only(labelled_df, config.control_file)
    )
    if config.balance:
        quotas_df = combining.balance_quotas(df)
        sampling_df = combining.downsample_treated(df, quotas_df, config.seed)
        folder.write_tables(
            balancing=quotas_df,
            thinning=sampling_df.select("row_id", "file_index", "t", "quota", "kept"),
        )
        df = sampling_df.filter("kept").drop("quota", "kept")
    deduplicated_df = (
        materialize(_deduplicate_rows(df, config, order_by)) if config.id_column else df
    )

    before_after_df = df.selectExpr("file_index", "false AS kept").union(
        deduplicated_df.selectExpr("file_index", "true")
    )
    counts_df = before_after_df.groupBy("file_index").agg(
        *aliased_columns(n_repeats="sum(IF(kept, -1, 1))", n_kept="count_if(kept)")
    )
    file_stats_df = hold(
        file_stats_df.join(counts_df, "file_index", "left").fillna(
            0, ["n_repeats", "n_kept"]
        )
    )
    if config.control_file is None and (
        imbalanced_file := file_stats_df.filter("imbalanced").first()
    ):
        logger.warning(
            "The files' treated shares differ by %.3f, which can bias the analysis.",
            imbalanced_file.share_spread,
        )
    if config.evaluation_file is not None:
        deduplicated_df = combining.mark_evaluation_file(
            deduplicated_df, config.evaluation_file
        )
    return deduplicated_df, file_stats_df


def _deduplicate_rows(
    df: DataFrame, config: PrepareConfig, order_by: Sequence[str]
) -> DataFrame:
    return (
        combining.deduplicate_by_id(df, "_identity", order_by).drop("_identity")
        if config.id_column
        else df
    )


def _find_numeric_string_columns(
    df: DataFrame,
    features: Sequence[str],
    categorical: Sequence[str],
    config: PrepareConfig,
) -> list[str]:
    """Return the string features to parse as numbers: those declared numeric or with mostly numeric values."""
    string_columns = [
        name
        for name in features
        if is_text(df.schema[name].dataType) and name not in categorical
    ]
    declared_numeric = [
        name
        for name in string_columns
        if name.lower() in _lowercase_names(config.numeric)
    ]
    columns_to_infer = [name for name in string_columns if name not in declared_numeric]
    return declared_numeric + (
        schema.numeric_text_columns(schema.numeric_text_report(df, columns_to_infer))
        if columns_to_infer
        else []
    )


def _downcast_tables(
    tables: Mapping[str, DataFrame], features: Sequence[str]
) -> dict[str, DataFrame]:
    """Downcast features to the narrowest types that fit the values in all tables, keeping their schemas identical."""
    combined_df, *remaining_dfs = tables.values()
    for df in remaining_dfs:
        combined_df = combined_df.union(df)
    target_types = schema.get_downcast_types(
        schema.narrowest_types(combined_df, features)
    )
    return {name: schema.cast_columns(df, target_types) for name, df in tables.items()}


def _get_metadata_columns(df: DataFrame) -> list[str]:
    return [name for name in METADATA_COLUMNS if name in df.columns]


def _lowercase_names(names: Iterable[str]) -> set[str]:
    return {name.lower() for name in names}
