"""Ship task-side Python code with the job.

Functions that run inside Spark tasks (file decoding, per-partition summaries) are
pickled by value, so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
