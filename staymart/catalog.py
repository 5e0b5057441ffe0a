"""Registry of jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from staymart.plans.cleaning import jobs as cleaning
from staymart.plans.models import jobs as models
from staymart.plans.profiles import jobs as profiles
from staymart.plans.quality import jobs as quality
from staymart.plans.rankings import jobs as rankings
from staymart.plans.reports import jobs as reports
from staymart.plans.warehouse import jobs as warehouse
from staymart.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        cleaning,
        rankings,
        profiles,
        quality,
        warehouse,
        reports,
        models,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
