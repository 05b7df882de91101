"""Shared decorator for jobs that publish their results to a warehouse."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import wraps

from shelfwise.sources.scratch import temporary_steps


def publishing[**Arguments, Result](
    job: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Decorate a job to drop its intermediate tables on exit. All results must be stored in its ``warehouse``."""
    signature = inspect.signature(job)

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        with temporary_steps(
            signature.bind(*args, **kwargs).arguments["warehouse"].spark
        ):
            return job(*args, **kwargs)

    return wrapper
