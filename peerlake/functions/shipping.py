"""Make Python code used inside Spark tasks available on the executors.

Modules that define pandas UDFs or task functions call :func:`ship_by_value` on
themselves, so their functions are serialised with the task instead of being
imported by name on the workers; the library then works without being installed
on every executor.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
