"""Job discovery. A job is a public function that takes ``(spark, source, settings)`` and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = ("plans", "audits", "history", "analytics", "models", "streaming")

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package in (importlib.import_module(f"tallyline.{name}") for name in PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            jobs.update(
                {
                    name: member
                    for name, member in members.items()
                    if _is_job(member, module_info.name)
                }
            )
    return jobs


def _is_job(member: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module_name
        or member.__name__.startswith("_")
    ):
        return False
    return list(inspect.signature(member).parameters)[:3] == [
        "spark",
        "source",
        "settings",
    ]
