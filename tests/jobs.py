"""Find a job function by its name across the plan modules."""

from vaultkit.plans import audit_jobs, enterprise, history_jobs, link_jobs, staging_jobs, storage_jobs, stream_jobs

MODULES = (staging_jobs, link_jobs, history_jobs, audit_jobs, storage_jobs, enterprise, stream_jobs)


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)
