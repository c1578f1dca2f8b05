"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from aislewise.plans import (
    cleaning,
    clustering,
    exploration,
    files,
    incremental,
    mining,
    preparation,
    profiles,
    rollout,
    segmentation,
    selection,
)

_MODULES = (
    *(files, exploration, cleaning, preparation),
    *(clustering, profiles, mining),
    *(selection, segmentation, rollout, incremental),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and inspect.getfullargspec(function).args == ["spark", "data_dir"]
}
