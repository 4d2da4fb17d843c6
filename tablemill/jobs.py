"""Registry of built-in jobs by name. Each takes a session and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tablemill.plans.conversion import queries as conversion
from tablemill.plans.games import queries as games
from tablemill.plans.images import queries as images
from tablemill.plans.learners import queries as learners
from tablemill.plans.resumes import queries as resumes
from tablemill.plans.retail import queries as retail
from tablemill.plans.sessions import queries as sessions
from tablemill.streaming import queries as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        sessions,
        conversion,
        resumes,
        learners,
        retail,
        images,
        games,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
