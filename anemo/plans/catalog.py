"""Every named job, for running by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from anemo.plans import bronze_reports, hub_reports, ingest_jobs, stream_jobs, table_jobs, wind_reports

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Job name to function; each takes the session and the folder of tables."""
    found: dict[str, Job] = {}
    for module in (hub_reports, bronze_reports, ingest_jobs, stream_jobs, table_jobs, wind_reports):
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == module.__name__:
                params = list(getattr(fn, "__code__").co_varnames[: fn.__code__.co_argcount])
                if params[:2] == ["spark", "folder"]:
                    found[name] = fn
    return dict(sorted(found.items()))
