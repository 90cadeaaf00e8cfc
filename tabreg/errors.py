"""Exception types that callers can handle separately."""


class SchemaError(ValueError):
    """A required column is missing or has an unsupported type."""


class NoTrainingRows(ValueError):
    """The table, split or fold has no usable rows to train on."""


class OutOfOrderError(ValueError):
    """New records are older than records already processed by an order-dependent job."""
