"""Every ready-made job by name: the functions that take a session and a folder of tables."""

import inspect
from types import ModuleType

from tabreg.plans import (
    exchange,
    exploration,
    line_items,
    preparation,
    run_logs,
    training,
    tuning,
    validation,
    valuation,
)
from tabreg.plans.results import Job
from tabreg.streaming import late_labels, monitoring, retraining, valuations


def _public_functions(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = {
    **_public_functions(preparation, exploration, training, tuning, validation),
    **_public_functions(valuation, run_logs, exchange, line_items),
    **_public_functions(valuations, monitoring, late_labels, retraining),
}
