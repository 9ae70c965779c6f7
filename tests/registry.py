"""Look up the (spark, root) job of a query by name in the plan modules."""

from estatelens.plans import (
    coverage_jobs, fact_jobs, job_runs, migration_jobs, panel_jobs, share_jobs, source_jobs,
    workload_jobs,
)
from estatelens.streaming import jobs as streaming_jobs

MODULES = [workload_jobs, source_jobs, fact_jobs, panel_jobs, job_runs,
           coverage_jobs, migration_jobs, share_jobs, streaming_jobs]


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and fn.__module__ == module.__name__:
            return fn
    raise KeyError(name)
