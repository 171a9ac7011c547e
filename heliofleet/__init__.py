"""Spark jobs for analysing telemetry from a fleet of solar plants."""

import sys

from pyspark import cloudpickle

from heliofleet.session import build_session
from heliofleet.sources.fleet import Fleet

__all__ = ["Fleet", "build_session"]
__version__ = "0.1.0"

# Pickle the helpers used in Python tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
