"""Look up a job of the library by its name."""

from svcpulse.plans import pipelines, quality, reports, zones
from svcpulse.streaming import jobs as streams

MODULES = [reports, quality, zones, pipelines, streams]


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
