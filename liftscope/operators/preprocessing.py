"""Category encodings and imputation values, fitted on training data and applied unchanged to new data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc
from pyspark.sql.types import DataType, DoubleType, StringType, StructField, StructType

from liftscope.functions.sql import (
    array,
    explode_records,
    derive,
    double,
    aliased_columns,
    quoted,
    text,
)
from liftscope.functions.values import (
    MISSING_LABEL,
    is_boolean,
    is_number,
    is_text,
    level_label,
    level_text,
    to_double,
)
from liftscope.operators.ordering import running_totals
from liftscope.operators.quantiles import exact_quantiles
from liftscope.operators.schema import conform
from liftscope.runtime import (
    MAX_BROADCAST_BYTES,
    run_concurrently,
    hold,
    join_materialized,
    local_table,
    materialize,
)
from liftscope.sources.outputs import Folder

FILL_METHODS = ("median", "mean", "zero", "mode", "max")
UNSEEN_CODE = -1
CODES_SCHEMA = "feature STRING, level STRING, code INT, n_rows BIGINT"

# Number of most frequent levels to broadcast when encoding a stream with a large code table.
FREQUENT_LEVELS = 10_000

# Maximum number of 64-bit words in the broadcast bitmap used to detect unseen levels in a stream.
BITMAP_WORDS = 1 << 20

FillValues = Mapping[str, float | None]


def fill_values(
    rows: DataFrame, columns: Sequence[str], method: str, at_most: int | None = None
) -> FillValues:
    """Compute each column's exact imputation value from its non-missing values, or ``None`` if undefined.

    For ``mode``, ties are broken by taking the smallest value.
    """
    if method not in FILL_METHODS:
        raise ValueError(f"Unknown fill method {method!r}; choose from {FILL_METHODS}")
    if method == "zero" or not columns:
        return dict.fromkeys(columns, 0.0)
    values_expr = array(
        to_double(quoted(name), rows.schema[name].dataType) for name in columns
    )
    values_df = rows.selectExpr(
        f"posexplode({values_expr}) AS (position, value)"
    ).filter("value IS NOT NULL")
    if method == "median":
        stats_df = exact_quantiles(
            values_df, ["position"], "value", {"fill": 0.5}, at_most=at_most
        )
    elif method == "mode":
        counts_df = values_df.groupBy("position", "value").count()
        stats_df = counts_df.groupBy("position").agg(
            *aliased_columns(fill="min_by(value, struct(-count, value))")
        )
    else:
        stats_df = values_df.groupBy("position").agg(
            *aliased_columns(fill=f"{method}(value)")
        )
    fills_by_position = {
        position: fill for position, fill in stats_df.collect() if not math.isnan(fill)
    }
    return {
        name: fills_by_position.get(position) for position, name in enumerate(columns)
    }


def filled_columns(schema: StructType, fills: FillValues) -> dict[str, str]:
    """Build SQL expressions that cast the columns to double and impute missing values."""
    return {
        name: f"coalesce({to_double(quoted(name), schema[name].dataType)}, {double(fill)})"
        for name, fill in fills.items()
    }


def category_codes(
    rows: DataFrame, columns: Sequence[str], order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Build the ``(feature, level, code, n_rows)`` lookup table, with codes from 0 in order of first appearance.

    Missing values form their own level. Levels are computed as a distributed table, so a column's
    cardinality can be as high as its row count.
    """
    if not columns:
        return local_table(rows.sparkSession, [], CODES_SCHEMA)
    exploded_levels = explode_records(
        {
            "feature": text(name),
            "level": level_text(quoted(name), rows.schema[name].dataType),
        }
        for name in columns
    )
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    levels_df = rows.select(*aliased_columns(position=sort_key), exploded_levels)
    stats_df = levels_df.groupBy("feature", "level").agg(
        *aliased_columns(position="min(position)", n_rows="count(*)")
    )
    ranked_df = running_totals(
        materialize(stats_df), ["feature"], ["position"], {"rank_no": "1L"}
    )
    return hold(
        ranked_df.selectExpr(
            "feature", "level", "CAST(rank_no - 1 AS INT) AS code", "n_rows"
        )
    )


@dataclass(frozen=True)
class Preprocessor:
    """Prepares features for modeling: casts numerics to double, passes booleans through and encodes categoricals.

    ``schema`` lists the features in order, with the types they are read as before encoding.
    ``codes`` is held in memory only if it passed the broadcast size check.
    """

    schema: StructType
    categorical: Sequence[str]
    codes: DataFrame
    fills: FillValues

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        categorical: Sequence[str] = (),
        fill_method: str | None = None,
        order_by: Sequence[str] = ("row_id",),
        at_most: int | None = None,
    ) -> Preprocessor:
        """Fit category codes and imputation values. String features and those in ``categorical`` are encoded."""
        fields = []
        categorical_cols = []
        numeric_cols = []
        for name in features:
            data_type = check_feature_type(rows.schema[name])
            if name in categorical or is_text(data_type):
                categorical_cols.append(name)
            elif is_number(data_type):
                numeric_cols.append(name)
                data_type = DoubleType()
            fields.append(StructField(name, data_type))
        codes_df, fills = run_concurrently(
            rows.sparkSession,
            [
                lambda: category_codes(rows, categorical_cols, order_by),
                lambda: (
                    fill_values(rows, numeric_cols, fill_method, at_most)
                    if fill_method
                    else {}
                ),
            ],
        )
        return cls(StructType(fields), categorical_cols, codes_df, fills)

    def transform(self, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``keep`` columns and the preprocessed features of a batch or streaming DataFrame.

        Absent columns and values that cannot be cast are treated as missing; unseen levels get ``UNSEEN_CODE``.
        """
        prepared_df = derive(
            conform(rows, self.schema, keep), **filled_columns(self.schema, self.fills)
        )
        for name in self.categorical:
            encoded_df = self.with_code(prepared_df, name, "_code")
            prepared_df = derive(
                encoded_df, **{name: f"coalesce(_code, {UNSEEN_CODE})"}
            ).drop("_code")
        return prepared_df

    def with_code(self, rows: DataFrame, feature: str, output: str) -> DataFrame:
        """Encode a categorical column that already conforms to the schema into ``output``; unseen levels get null."""
        label_expr = level_label("level", StringType())
        levels_df = self.codes.filter(f"feature = {text(feature)}")
        lookup_df = levels_df.select(
            *aliased_columns(**{"_level": label_expr, output: "code"})
        )
        keyed_df = derive(
            rows, _level=level_label(quoted(feature), self.schema[feature].dataType)
        )
        if self.codes.isLocal():
            return keyed_df.join(broadcast(lookup_df), "_level", "left").drop("_level")
        if rows.isStreaming:
            return _with_streamed_code(
                keyed_df, derive(levels_df, _level=label_expr), output
            )
        return join_materialized(keyed_df, hold(lookup_df), ["_level"], "left").drop(
            "_level"
        )

    def save(self, folder: Folder) -> None:
        folder.write_table("codes", self.codes)
        folder.write_json(
            "columns",
            {
                "schema": self.schema.jsonValue(),
                "categorical": list(self.categorical),
                "fills": self.fills,
            },
        )

    @classmethod
    def load(cls, folder: Folder) -> Preprocessor:
        metadata = folder.read_json("columns")
        codes_df = hold(
            folder.spark.read.schema(CODES_SCHEMA).parquet(folder.path_of("codes"))
        )
        return cls(
            StructType.fromJson(metadata["schema"]),
            metadata["categorical"],
            codes_df,
            metadata["fills"],
        )


def _with_streamed_code(rows: DataFrame, levels: DataFrame, output: str) -> DataFrame:
    """Encode a stream, which cannot be materialized and salted, using a large lookup table of levels.

    Missing and frequent levels are encoded by a size-bounded broadcast join, and a bitmap of all level hashes
    rules out most unseen levels. These rows get row-hash join keys to avoid skew in the join with the full table.
    """
    short_levels_df = levels.filter(
        f"octet_length(level) <= {MAX_BROADCAST_BYTES // FREQUENT_LEVELS}"
    )
    frequent_df = (
        short_levels_df.orderBy(desc("n_rows"), "code")
        .limit(FREQUENT_LEVELS)
        .select("_level", "code")
    )
    missing_df = levels.filter("level IS NULL").selectExpr(
        f"'{MISSING_LABEL}'", "max(code)"
    )
    hot_keys_df = materialize(
        frequent_df.union(missing_df).selectExpr("_level", "struct(code) AS _known")
    )
    word = f"pmod(shiftright(xxhash64(_level), 6), {BITMAP_WORDS})"
    mask = "shiftleft(1L, INT(xxhash64(_level) & 63))"
    bitmap_df = materialize(
        derive(levels, _word=word)
        .groupBy("_word")
        .agg(*aliased_columns(_bits=f"bit_or({mask})"))
    )

    enriched_df = derive(rows, _word=word).join(
        broadcast(hot_keys_df), "_level", "left"
    )
    enriched_df = enriched_df.join(broadcast(bitmap_df), "_word", "left")
    needs_lookup = f"_known IS NULL AND (_bits & {mask}) != 0"
    rekeyed_df = derive(
        enriched_df,
        _level=f"IF({needs_lookup}, _level, STRING(xxhash64(to_json(struct(*)))))",
    )
    joined_df = rekeyed_df.drop("_word", "_bits").join(
        levels.selectExpr("_level", "code AS _other"), "_level", "left"
    )
    return derive(joined_df, **{output: "coalesce(_known.code, _other)"}).drop(
        "_level", "_known", "_other"
    )


def check_feature_type(field: StructField) -> DataType:
    """Return the field's data type, raising ``TypeError`` unless it is numeric, boolean or string."""
    if not (
        is_number(field.dataType)
        or is_boolean(field.dataType)
        or is_text(field.dataType)
    ):
        raise TypeError(
            f"Feature {field.name!r} is a {field.dataType.simpleString()}; use numbers, flags or text."
        )
    return field.dataType
