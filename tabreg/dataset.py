"""A raw table paired with its column spec, used as the input to every training step."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tabreg.functions.numeric import all_finite
from tabreg.operators import profile
from tabreg.operators.features import (
    derive,
    fit_preprocessor_on_derived,
    require_columns,
    filter_usable_rows,
)
from tabreg.operators.sampling import filter_test_rows, split_rows, filter_train_rows
from tabreg.runtime import write_through
from tabreg.spec import TableSpec, is_reserved


@dataclass(frozen=True)
class Dataset:
    """A raw table with lazily evaluated views for training.

    The scaler is fitted on all usable rows, or only on training rows if `scale_on_train` is set.
    Set `store` for multi-pass jobs to read the raw table once and materialize it with its derived
    features and split. The views exclude columns that have a reserved name and no role in the spec.
    """

    raw: DataFrame
    spec: TableSpec
    scale_on_train: bool = False
    store: bool = False

    def __post_init__(self) -> None:
        require_columns(self.raw, self.spec.measures, self.spec.key)

    @property
    def _split(self) -> DataFrame:
        return split_rows(
            self.raw.drop(*filter(is_reserved, self.raw.columns)), key=self.spec.key
        )

    @cached_property
    def _stored(self) -> DataFrame:
        """Materialized rows, with `_usable` precomputed so later passes can prune columns."""
        df = derive(self._split, self.spec.derived)
        return write_through(df.withColumn("_usable", all_finite(*self.spec.variables)))

    @cached_property
    def all_rows(self) -> DataFrame:
        """All rows, including unusable ones, with unscaled features and the `split` column."""
        if self.store:
            return self._stored.drop("_usable")
        return derive(self._split, self.spec.derived)

    @cached_property
    def rows(self) -> DataFrame:
        """The usable subset of `all_rows`."""
        if self.store:
            return self._stored.filter("_usable").drop("_usable")
        return filter_usable_rows(self._split, self.spec)

    @property
    def train(self) -> DataFrame:
        """The training split of `rows`."""
        return filter_train_rows(self.rows)

    @property
    def test(self) -> DataFrame:
        """The test split of `rows`."""
        return filter_test_rows(self.rows)

    @property
    def underived(self) -> DataFrame:
        """`rows` without the derived features, which a saved pipeline computes itself."""
        return self.rows.drop(*(feature.name for feature in self.spec.derived))

    @cached_property
    def preprocessor(self) -> PipelineModel:
        """The fitted pipeline for feature derivation, vector assembly and scaling."""
        return fit_preprocessor_on_derived(
            self.train if self.scale_on_train else self.rows, self.spec
        )

    @cached_property
    def scaled(self) -> DataFrame:
        """`rows` with the standardized `features` vector."""
        _, assembler, scaler = self.preprocessor.stages
        return scaler.transform(assembler.transform(self.rows))

    def sizes(self) -> DataFrame:
        """Return one row with the feature count and total, dropped, train and test row counts."""
        return profile.split_sizes(self.all_rows, self.spec.features, self.spec.label)

    def reports(self) -> dict[str, DataFrame]:
        """Return the profiling reports available before training, keyed by name."""
        statistics = profile.describe_columns(self.all_rows, self.spec.measures)
        return {"column_statistics": statistics, "split_sizes": self.sizes()}
