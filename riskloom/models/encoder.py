"""Numeric scaling and one-hot encoding, fitted on training data and applied to any DataFrame."""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from functools import cached_property
from itertools import groupby

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from riskloom.functions.sql_text import double_literal, quoted, text_literal
from riskloom.operators.ordered import with_row_number
from riskloom.operators.skew import join_lookup
from riskloom.schemas import ENCODER_SCHEMA, FEATURES, LABEL, ROW_ID, to_ddl
from riskloom.sources.tables import create_local_dataframe, require_columns, write_table
from riskloom.workspace import run_in_parallel, materialize

NUMERIC, CATEGORICAL = "num", "cat"
# Saved encoders with up to this many features are collected to the driver, so their features can be in any order.
MAX_COLLECTED_FEATURES = 10_000

_ENTRY_BYTES = 128

# Floating-point sums depend on row order. Rounding to about 1e-12 of the standard deviation removes that noise, so
# the same data produces the same encoder regardless of partitioning.
_ROUNDING_STEP_SQL = "pow(2, floor(log2(stddev_pop(value))) - 40)"

# SQL aggregates that compute a column's (center, spread) for each scaler.
SCALERS = {
    "standard": (
        f"rint(avg(value) / {_ROUNDING_STEP_SQL}) * {_ROUNDING_STEP_SQL}",
        f"rint(stddev_pop(value) / {_ROUNDING_STEP_SQL}) * {_ROUNDING_STEP_SQL}",
    ),
    "minmax": ("min(value)", "max(value) - min(value)"),
}


@dataclass(frozen=True)
class Feature:
    """A scaled feature, (column - center) / spread, or a one-hot indicator for ``category``."""

    name: str
    kind: str
    column: str
    category: str | None = ""
    center: float | None = 0.0
    spread: float = 1.0


@dataclass(frozen=True)
class _OneHotBlock:
    """Contiguous one-hot features for distinct categories of one column, with their estimated lookup size in bytes."""

    column: str
    size: int
    lookup_bytes: int


class Encoder:
    """An ordered list of features that can be saved to and loaded from a table.

    ``layout`` maps start indices to numeric features and one-hot blocks. Categories are kept in ``vocabulary``, an
    ``ENCODER_SCHEMA`` DataFrame that is joined to the input, so there is no limit on cardinality.
    """

    def __init__(
        self, layout: dict[int, Feature | _OneHotBlock], vocabulary: DataFrame
    ):
        self._layout = dict(sorted(layout.items()))
        self._vocabulary = vocabulary
        self._numbers = {
            start: spec
            for start, spec in self._layout.items()
            if isinstance(spec, Feature)
        }
        self._runs = {
            start: spec
            for start, spec in self._layout.items()
            if isinstance(spec, _OneHotBlock)
        }

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Encoder) and self.features == other.features

    @classmethod
    def of(cls, spark: SparkSession, features: Sequence[Feature]) -> "Encoder":
        """Build an encoder from the given features."""
        layout, blocks, block = {}, {}, {}
        for index, feature in enumerate(features):
            if feature.kind == NUMERIC:
                layout[index], block = feature, {}
                continue
            if (
                not block
                or feature.category in block
                or features[index - 1].column != feature.column
            ):
                block = blocks[index] = {}
            block[feature.category] = _ENTRY_BYTES + len(
                f"{feature.name}{feature.category}".encode()
            )
        for start, block in blocks.items():
            layout[start] = _OneHotBlock(
                features[start].column, len(block), sum(block.values())
            )
        return cls(
            layout,
            _features_to_df(
                spark,
                (entry for entry in enumerate(features) if entry[1].kind != NUMERIC),
            ),
        )

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str] | None = None,
        categorical: Sequence[str] | None = None,
        scaler: str = "standard",
    ) -> "Encoder":
        """Fit scaled numeric features, followed by one-hot features in code point order with nulls last.

        ``scaler`` is ``'standard'`` (mean and population standard deviation) or ``'minmax'``. Constant columns get a
        spread of 1. See :func:`resolve_column_roles` for how columns are selected.
        """
        if scaler not in SCALERS:
            raise ValueError(
                f"Unknown scaler {scaler!r}; expected one of {', '.join(SCALERS)}."
            )
        numeric, categorical = resolve_column_roles(df, numeric, categorical)
        numeric_features, (blocks, vocabulary) = run_in_parallel(
            df.sparkSession,
            [
                lambda: _fit_numeric_features(df, numeric, scaler),
                lambda: _fit_one_hot_features(df, categorical, len(numeric)),
            ],
        )
        return cls(dict(enumerate(numeric_features)) | blocks, vocabulary)

    @classmethod
    def from_table(cls, df: DataFrame) -> "Encoder":
        """Load an encoder from ``ENCODER_SCHEMA`` rows. Large encoders must use the layout produced by :meth:`fit`."""
        df = df.select(*ENCODER_SCHEMA)
        head = df.take(MAX_COLLECTED_FEATURES + 1)
        if len(head) <= MAX_COLLECTED_FEATURES:
            return cls.of(
                df.sparkSession,
                [
                    Feature(*row[1:])
                    for row in sorted(head, key=lambda row: row.input_id)
                ],
            )
        numeric_features = {
            row.input_id: Feature(*row[1:])
            for row in df.filter(F.col("kind") == NUMERIC).collect()
        }
        vocabulary = materialize(df.filter(F.col("kind") != NUMERIC))
        return cls(numeric_features | _find_one_hot_blocks(vocabulary), vocabulary)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        """Load an encoder written by :meth:`save`."""
        return cls.from_table(spark.read.schema(to_ddl(ENCODER_SCHEMA)).parquet(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics, categories and ordered feature names, overwriting any previous save."""
        features_df = _features_to_df(spark, self._numbers.items()).unionByName(
            self._vocabulary
        )
        write_table(
            features_df.coalesce(self.width // MAX_COLLECTED_FEATURES + 1), path
        )

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self._numbers) + sum(block.size for block in self._runs.values())

    @cached_property
    def features(self) -> tuple[Feature, ...]:
        """All features in order, collected to the driver. Used to name model parameters; not needed for encoding."""
        by_index = self._numbers | {
            row.input_id: Feature(*row[1:]) for row in self._vocabulary.collect()
        }
        return tuple(by_index[index] for index in sorted(by_index))

    @property
    def names(self) -> list[str]:
        """The feature names in order."""
        return [feature.name for feature in self.features]

    @property
    def columns(self) -> list[str]:
        """The input columns that the features are derived from."""
        return list(dict.fromkeys(spec.column for spec in self._layout.values()))

    def name_of(self, index_col: str) -> Column:
        """Return the feature name for the zero-based index in ``index_col``."""
        return F.expr(
            f"CAST(array({', '.join(map(text_literal, self.names))}) AS ARRAY<STRING>)[{quoted(index_col)}]"
        )

    def scale(self, df: DataFrame) -> DataFrame:
        """Replace numeric columns with their scaled values. Null and NaN become null."""
        return df.withColumns(
            {
                feature.column: F.expr(_scaling_sql(feature))
                for feature in self._numbers.values()
            }
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` array column. Categories not seen in training are encoded as all zeros."""
        array_exprs = []
        for is_numeric, group in groupby(
            self._layout.items(), lambda entry: entry[0] in self._numbers
        ):
            if is_numeric:
                array_exprs.append(
                    f"array({', '.join(_scaling_sql(feature) for _, feature in group)})"
                )
            else:
                array_exprs += [
                    _one_hot_sql(f"_number_{start} - {start}", block.size)
                    for start, block in group
                ]
        features_sql = (
            f"concat({', '.join(array_exprs)})"
            if array_exprs
            else "CAST(array() AS ARRAY<DOUBLE>)"
        )
        lookup_cols = [
            f"_{field}_{start}" for start in self._runs for field in ("number", "name")
        ]
        return (
            self._look_up(df)
            .withColumn(FEATURES, F.expr(features_sql))
            .drop(*lookup_cols)
        )

    def with_vector(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the output of :meth:`encode` as an MLlib vector. Cost scales with columns rather than categories."""
        feature_cols = {start: f"_part_{start}" for start in self._layout}
        input_exprs = [
            F.expr(_scaling_sql(feature)).alias(feature_cols[start])
            for start, feature in self._numbers.items()
        ]
        index_cols = [f"_place_{start}" for start in self._runs]
        for index_col, (start, block) in zip(
            index_cols, self._runs.items(), strict=True
        ):
            # Unseen categories get an extra index that encodes as all zeros. Declaring the size avoids a scan in fit().
            metadata = {"ml_attr": {"type": "nominal", "num_vals": block.size + 1}}
            input_exprs.append(
                F.expr(f"nvl(_number_{start} - {start}, {block.size})").alias(
                    index_col, metadata=metadata
                )
            )
        prepared_df = self._look_up(df).select("*", *input_exprs)
        if index_cols:
            one_hot_encoder = OneHotEncoder(
                inputCols=index_cols,
                outputCols=[feature_cols[start] for start in self._runs],
            )
            prepared_df = one_hot_encoder.fit(prepared_df).transform(prepared_df)
        assembled_df = VectorAssembler(
            inputCols=list(feature_cols.values()), outputCol=output_col
        ).transform(prepared_df)
        lookup_cols = [
            f"_{field}_{start}" for start in self._runs for field in ("number", "name")
        ]
        return assembled_df.drop(*lookup_cols, *index_cols, *feature_cols.values())

    def entries(self, df: DataFrame) -> DataFrame:
        """Return the feature matrix in sparse long format: numeric and active one-hot features per ``row_id``."""
        entry_exprs = [
            (index, text_literal(feature.name), _scaling_sql(feature))
            for index, feature in self._numbers.items()
        ]
        entry_exprs += [
            (f"_number_{start}", f"_name_{start}", "1D") for start in self._runs
        ]
        structs = ", ".join(
            "struct({} AS feature_no, {} AS feature, {} AS feature_value)".format(
                *entry
            )
            for entry in entry_exprs
        )
        return (
            self._look_up(df).selectExpr(ROW_ID, f"inline(array({structs}))").dropna()
        )

    def _look_up(self, df: DataFrame) -> DataFrame:
        """Join the vocabulary to add the index and name of the active feature in each one-hot block."""
        require_columns(df, self.columns, "The input of the model")
        for start, block in self._runs.items():
            lookup_df = self._vocabulary.filter(
                f"input_id >= {start} AND input_id < {start + block.size}"
            ).selectExpr(
                f"{_join_key('category')} AS _category",
                f"INT(input_id) AS _number_{start}",
                f"feature AS _name_{start}",
            )
            keyed_df = df.withColumn("_category", F.expr(_join_key(block.column)))
            df = join_lookup(
                keyed_df,
                lookup_df,
                ["_category"],
                "left",
                lookup_bytes=block.lookup_bytes,
            )
        return df.drop("_category")


def resolve_column_roles(
    df: DataFrame,
    numeric: Sequence[str] | None = None,
    categorical: Sequence[str] | None = None,
) -> tuple[list[str], list[str]]:
    """Return the numeric and categorical columns to encode, skipping any that are missing from ``df``.

    Unless both lists are given, roles of unlisted columns are inferred from the schema: numbers and booleans are
    numeric, and strings are categorical. Inference skips the row ID, the label and other types, such as timestamps.
    """
    roles = dict.fromkeys(numeric or (), NUMERIC) | dict.fromkeys(
        categorical or (), CATEGORICAL
    )
    dtypes = {field.name: field.dataType for field in df.schema}
    if numeric is None or categorical is None:
        roles = {
            name: roles.get(name) or _infer_role(name, dtype)
            for name, dtype in dtypes.items()
        }
    present_roles = {name: role for name, role in roles.items() if name in dtypes}
    return tuple(
        [name for name in present_roles if present_roles[name] == role]
        for role in (NUMERIC, CATEGORICAL)
    )


def _infer_role(name: str, dtype: DataType) -> str | None:
    if name in (ROW_ID, LABEL):
        return None
    if isinstance(dtype, NumericType | BooleanType):
        return NUMERIC
    return CATEGORICAL if isinstance(dtype, StringType) else None


def _fit_numeric_features(
    df: DataFrame, columns: Sequence[str], scaler: str
) -> list[Feature]:
    if not columns:
        return []
    center, spread = SCALERS[scaler]
    stats_expr = F.expr(
        f"IF(min(value) < max(value), array({center}, {spread}), array(min(value), 1D))"
    )
    casts_sql = ", ".join(f"DOUBLE({quoted(column)})" for column in columns)
    values_df = df.selectExpr(
        f"posexplode(array({casts_sql})) AS (position, value)"
    ).filter("NOT isnan(value)")
    stats_by_index = dict(values_df.groupBy("position").agg(stats_expr).collect())
    return [
        Feature(
            f"num__{column}",
            NUMERIC,
            column,
            "",
            *stats_by_index.get(index, (None, 1.0)),
        )
        for index, column in enumerate(columns)
    ]


def _fit_one_hot_features(
    df: DataFrame, columns: Sequence[str], start: int
) -> tuple[dict[int, _OneHotBlock], DataFrame]:
    if not columns:
        return {}, _features_to_df(df.sparkSession, [])
    casts_sql = ", ".join(f"STRING({quoted(column)})" for column in columns)
    categories_df = df.selectExpr(
        f"posexplode(array({casts_sql})) AS (position, category)"
    ).distinct()
    vocabulary = materialize(
        with_row_number(
            categories_df, "number", [], ["position", F.asc_nulls_last("category")]
        )
        .withColumn("input_column", F.lit(list(columns))[F.col("position")])
        .selectExpr(
            f"BIGINT({start - 1} + number) AS input_id",
            "concat('cat__', input_column, '_', nvl(category, 'nan')) AS feature",
            f"'{CATEGORICAL}' AS kind",
            "input_column",
            "category",
            "0D AS center",
            "1D AS spread",
        )
    )
    return _find_one_hot_blocks(vocabulary), vocabulary


def _find_one_hot_blocks(vocabulary: DataFrame) -> dict[int, _OneHotBlock]:
    row_bytes = F.expr(
        f"{_ENTRY_BYTES} + octet_length(feature) + nvl(octet_length(category), 0)"
    )
    stats_df = vocabulary.groupBy("input_column").agg(
        F.count("*"), F.sum(row_bytes), F.min("input_id"), F.max("input_id")
    )
    blocks = {}
    for column, count, lookup_bytes, start, end in stats_df.collect():
        if end - start + 1 != count:
            raise ValueError(f"The indicators of {column} do not follow each other.")
        blocks[start] = _OneHotBlock(column, count, lookup_bytes)
    return blocks


def _features_to_df(
    spark: SparkSession, features: Iterable[tuple[int, Feature]]
) -> DataFrame:
    return create_local_dataframe(
        spark,
        [(index, *astuple(feature)) for index, feature in features],
        ENCODER_SCHEMA,
    )


def _one_hot_sql(index_sql: str, size: int) -> str:
    """Build SQL for a one-hot array by slicing a constant array with a single 1 in the middle."""
    padded_array = (
        f"concat(array_repeat(0D, {size - 1}), array(1D), array_repeat(0D, {size}))"
    )
    return f"slice({padded_array}, {size} - nvl({index_sql}, -1), {size})"


def _scaling_sql(feature: Feature) -> str:
    value = f"nanvl(DOUBLE({quoted(feature.column)}), NULL)"
    return f"({value} - {double_literal(feature.center)}) / {double_literal(feature.spread)}"


def _join_key(column: str) -> str:
    """Build SQL for a null-safe string join key, so that null categories also match their vocabulary entry."""
    return f"nvl(concat('=', STRING({quoted(column)})), '')"
