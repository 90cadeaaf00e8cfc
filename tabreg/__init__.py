"""Regression analytics on Spark tables: prepare, profile, train, tune, compare and serve."""

from tabreg.errors import NoTrainingRows, SchemaError
from tabreg.spec import Derived, TableSpec, distance, ratio

__all__ = ["Derived", "NoTrainingRows", "SchemaError", "TableSpec", "distance", "ratio"]
