"""Column roles for a table, which are the only schema information that operators need."""

import re
from dataclasses import dataclass

from tabreg.errors import SchemaError
from tabreg.functions import sql_text

# Columns appended by operators and saved models. Their internal columns start with an underscore.
RESERVED_NAMES = (
    "split",
    "fold",
    "features",
    "raw_features",
    "prediction",
    "predictions",
    "donor",
)

# Spark's default column names for tuples and headerless CSV files.
_UNNAMED = re.compile(r"_c?\d+")


def is_reserved(name: str) -> bool:
    """Return whether the column name is reserved for use by operators."""
    return name.lower() in RESERVED_NAMES or (
        name[:1] == "_" and not _UNNAMED.fullmatch(name)
    )


@dataclass(frozen=True)
class Derived:
    """A feature computed from other columns and rounded to `digits` decimals.

    The formula is a SQL string so that it can be saved as part of a model.
    """

    name: str
    formula: str
    operands: tuple[str, ...]
    digits: int

    @property
    def sql(self) -> str:
        """SQL for the rounded value, which is null if an operand or the result isn't finite."""
        is_finite = sql_text.all_finite(
            [*map(sql_text.as_double, self.operands), self.formula]
        )
        return f"IF({is_finite}, {sql_text.round_half_up(self.formula, self.digits)}, NULL)"


def ratio(name: str, numerator: str, denominator: str, digits: int) -> Derived:
    """Define a feature as the ratio of two columns; null where the denominator is zero."""
    formula = f"try_divide({sql_text.as_double(numerator)}, {sql_text.as_double(denominator)})"
    return Derived(name, formula, (numerator, denominator), digits)


def distance(
    name: str, lat: str, lon: str, center: tuple[float, float], digits: int
) -> Derived:
    """Define a feature as the planar distance in degrees from a row's coordinates to `center`."""
    squared_diffs = [
        f"pow({sql_text.as_double(column)} - {sql_text.double(origin)}, 2)"
        for column, origin in zip((lat, lon), center)
    ]
    return Derived(name, f"sqrt({' + '.join(squared_diffs)})", (lat, lon), digits)


@dataclass(frozen=True)
class TableSpec:
    """The key, label and feature columns of a table.

    Rows with equal keys are always assigned to the same split, fold and sample. These columns must
    not use any of the `RESERVED_NAMES` (case-insensitive) or start with an underscore,
    except for Spark's default names such as `_1` and `_c0`.
    """

    key: tuple[str, ...]
    label: str
    inputs: tuple[str, ...]
    derived: tuple[Derived, ...] = ()

    def __post_init__(self) -> None:
        names = [*self.key, *self.features, self.label]
        if not self.key or not self.features:
            raise ValueError("a table needs at least one key column and one feature")
        if len(set(names)) < len(names):
            raise ValueError(f"a column can have only one role: {names}")
        used_names = dict.fromkeys([*names, *self.sources])
        if reserved := [name for name in used_names if is_reserved(name)]:
            raise SchemaError(
                f"rename {', '.join(reserved)}: such names are kept for working columns"
            )

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names in vector order: inputs, followed by derived features."""
        return (*self.inputs, *(feature.name for feature in self.derived))

    @property
    def sources(self) -> tuple[str, ...]:
        """The raw columns that the features depend on."""
        operands = (name for feature in self.derived for name in feature.operands)
        return tuple(dict.fromkeys((*self.inputs, *operands)))

    @property
    def measures(self) -> tuple[str, ...]:
        """The raw numeric columns, with the label last."""
        return (*self.sources, self.label)

    @property
    def variables(self) -> tuple[str, ...]:
        """The feature columns, followed by the label."""
        return (*self.features, self.label)
