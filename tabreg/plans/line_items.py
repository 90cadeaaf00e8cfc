"""Jobs that reuse the operators on `lineitem`, a table unrelated to the housing data."""

from pyspark.sql import DataFrame, SparkSession

from tabreg.dataset import Dataset
from tabreg.operators.evaluation import LINEAR, METRICS, evaluate_models
from tabreg.operators.features import ratio_features
from tabreg.operators.linear_family import solve_linear
from tabreg.operators.profile import describe_columns
from tabreg.plans.results import doubles, doubles_schema
from tabreg.sources.tables import read_table
from tabreg.spec import TableSpec

# Keyed by order so that all line items of an order are assigned to the same split.
LINE_PRICE = TableSpec(
    key=("l_orderkey",),
    label="l_extendedprice",
    inputs=("l_quantity", "l_discount", "l_tax"),
)


def lineitem_ratio_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the line item measures and two ratios, one of which often has a zero denominator."""
    ratios = {
        "unit_price": ("l_extendedprice", "l_quantity", 2),
        "tax_per_discount": ("l_tax", "l_discount", 4),
    }
    line_items = ratio_features(read_table(spark, data_dir, "lineitem"), ratios)
    return describe_columns(line_items, [*LINE_PRICE.measures, *ratios])


@doubles_schema("split string, n bigint", doubles(*METRICS))
def lineitem_regression(
    spark: SparkSession, data_dir: str, spec: TableSpec = LINE_PRICE
) -> DataFrame:
    """Split the line items, then fit and evaluate an elastic net using the columns in `spec`."""
    dataset = Dataset(read_table(spark, data_dir, "lineitem"), spec)
    return evaluate_models(
        {LINEAR: solve_linear(dataset.train, spec)}, dataset.rows, spec.label
    )
