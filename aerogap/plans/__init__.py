"""Named jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding the input tables as ``<table>.parquet``.
"""

from __future__ import annotations

import importlib
from collections.abc import Callable

_MODULES = ["panel", "holdout", "draws", "model", "fitting", "hourly", "streams"]


def find_job(name: str) -> Callable:
    """The job function called ``name`` in one of the plan modules."""
    for module_name in _MODULES:
        try:
            module = importlib.import_module(f"{__name__}.{module_name}")
        except ModuleNotFoundError:
            continue
        job = getattr(module, name, None)
        if callable(job):
            return job
    raise KeyError(name)
