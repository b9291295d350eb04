"""Registry of all plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillfold.plans import (
    chain,
    history,
    loading,
    menu,
    models,
    posts,
    prices,
    reporting,
    streams,
    weekly,
)
from tillfold.plans.steps import loading as loading_steps
from tillfold.plans.steps import menu as menu_steps
from tillfold.plans.steps import outputs as output_steps
from tillfold.plans.steps import posts as post_steps
from tillfold.plans.steps import weekly as weekly_steps

_MODULES = (
    reporting,
    loading,
    weekly,
    menu,
    posts,
    chain,
    prices,
    history,
    models,
    streams,
    loading_steps,
    weekly_steps,
    menu_steps,
    post_steps,
    output_steps,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
