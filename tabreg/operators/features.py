"""Build feature vectors from raw columns: validate, derive, filter, assemble and standardize."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import NumericType

from tabreg.errors import NoTrainingRows, SchemaError
from tabreg.functions import sql_text
from tabreg.functions.numeric import all_finite
from tabreg.spec import Derived, TableSpec, distance, ratio

FEATURES = "features"
RAW_FEATURES = "raw_features"
# Alias for the label column passed to MLlib, which can't handle column names containing dots.
LABEL = "_label"


def require_columns(
    df: DataFrame, numeric: Sequence[str], others: Sequence[str] = ()
) -> None:
    """Raise `SchemaError` listing any columns that are missing or should be numeric but aren't."""
    types = {field.name: field.dataType for field in df.schema}
    errors = [f"{name} is missing" for name in (*others, *numeric) if name not in types]
    errors += [
        f"{name} is {types[name].simpleString()}, not numeric"
        for name in numeric
        if name in types and not isinstance(types[name], NumericType)
    ]
    if errors:
        raise SchemaError("; ".join(errors))


def require_absent_columns(df: DataFrame, *names: str) -> None:
    """Raise `SchemaError` if adding columns with these names would overwrite existing ones."""
    if conflicts := [
        name for name in df.columns if name.lower() in map(str.lower, names)
    ]:
        raise SchemaError(
            f"rename or drop {', '.join(conflicts)}: the result would overwrite it"
        )


def numeric_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """Validate that `columns` are numeric and return them. Defaults to all numeric columns."""
    if columns is None:
        return [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
    require_columns(df, columns)
    return list(columns)


def select_features(
    df: DataFrame,
    label: str,
    key: Sequence[str],
    ignore: Sequence[str] = (),
    derived: Sequence[Derived] = (),
) -> TableSpec:
    """Build a spec with all columns except `label`, `key` and `ignore` as inputs, in schema order."""
    inputs = tuple(name for name in df.columns if name not in {label, *key, *ignore})
    require_columns(df, [*inputs, label], key)
    return TableSpec(tuple(key), label, inputs, tuple(derived))


def derive(df: DataFrame, features: Iterable[Derived]) -> DataFrame:
    """Append derived features. Values that can't be computed are null; no rows are dropped."""
    features = list(features)
    require_columns(
        df, sorted({name for feature in features for name in feature.operands})
    )
    return df.withColumns({feature.name: expr(feature.sql) for feature in features})


def ratio_features(
    df: DataFrame, ratios: Mapping[str, tuple[str, str, int]]
) -> DataFrame:
    """Append rounded ratios, given as {name: (numerator, denominator, digits)}."""
    return derive(df, (ratio(name, *definition) for name, definition in ratios.items()))


def distance_feature(
    df: DataFrame,
    lat: str,
    lon: str,
    center: tuple[float, float],
    digits: int = 4,
    name: str = "dist_center",
) -> DataFrame:
    """Append the rounded planar distance, in degrees, to a fixed point."""
    return derive(df, [distance(name, lat, lon, center, digits)])


def _finite_features_predicate(spec: TableSpec) -> str:
    # Check the unrounded formulas so the filter is cheap and applies directly to the scan.
    formulas = (feature.formula for feature in spec.derived)
    return sql_text.all_finite([*map(sql_text.as_double, spec.sources), *formulas])


def filter_scorable_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep rows whose features are all finite and append derived features. No label is required."""
    require_columns(df, spec.sources)
    return derive(df.filter(_finite_features_predicate(spec)), spec.derived)


def filter_usable_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows usable for training: scorable rows that also have a finite label."""
    require_columns(df, spec.measures, spec.key)
    return filter_scorable_rows(df.filter(all_finite(spec.label)), spec)


def build_derivation_stage(spec: TableSpec) -> SQLTransformer:
    """Build a stage equivalent to `filter_scorable_rows`, to precede a model in a saved pipeline."""
    derived = "".join(f", {f.sql} AS {sql_text.name(f.name)}" for f in spec.derived)
    statement = (
        f"SELECT *{derived} FROM __THIS__ WHERE {_finite_features_predicate(spec)}"
    )
    return SQLTransformer(statement=statement)


def drop_invalid_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of `columns`. Infinite values are kept."""
    require_columns(df, columns)
    return df.dropna(subset=[sql_text.name(column) for column in columns])


def build_assembler(
    features: Sequence[str], output_col: str = RAW_FEATURES
) -> VectorAssembler:
    """Build a `VectorAssembler` for the features, which must not contain nulls or NaNs."""
    return VectorAssembler(
        inputCols=list(map(sql_text.name, features)), outputCol=output_col
    )


def _build_scaler(with_mean: bool = True, with_std: bool = True) -> StandardScaler:
    return StandardScaler(
        inputCol=RAW_FEATURES, outputCol=FEATURES, withMean=with_mean, withStd=with_std
    )


def assemble_features(
    df: DataFrame, features: Sequence[str], output_col: str = RAW_FEATURES
) -> DataFrame:
    """Assemble the features into one vector column, dropping rows with a null or NaN feature."""
    require_absent_columns(df, output_col)
    return build_assembler(features, output_col).transform(
        drop_invalid_rows(df, features)
    )


def standardize(
    df: DataFrame, with_mean: bool = True, with_std: bool = True
) -> DataFrame:
    """Append `features`: the z-scores of the assembled vector. A constant feature becomes 0."""
    require_absent_columns(df, FEATURES)
    return _build_scaler(with_mean, with_std).fit(df).transform(df)


def fit_preprocessor(df: DataFrame, spec: TableSpec) -> PipelineModel:
    """Fit a derivation, assembly and scaling pipeline on the usable rows of a raw table.

    The pipeline turns raw rows, labelled or not, into scorable rows with a `features` vector.
    """
    return fit_preprocessor_on_derived(filter_usable_rows(df, spec), spec)


def fit_preprocessor_on_derived(usable_df: DataFrame, spec: TableSpec) -> PipelineModel:
    """Like `fit_preprocessor`, but for usable rows that already have their derived features."""
    features_df = usable_df.select(*map(sql_text.name, spec.features))
    if features_df.isEmpty():
        raise NoTrainingRows("no usable rows to fit the scaling on")
    assembler = build_assembler(spec.features)
    scaler_model = _build_scaler().fit(assembler.transform(features_df))
    return PipelineModel([build_derivation_stage(spec), assembler, scaler_model])


def unpack_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace each feature column with its value in the `features` vector."""
    values = {
        name: expr(f"{FEATURES}[{position}]") for position, name in enumerate(features)
    }
    return df.withColumn(FEATURES, vector_to_array(col(FEATURES))).withColumns(values)
