"""Send the Python code that runs inside tasks along with the tasks.

Grouped pandas steps run in Python worker processes on the executors.  The
modules defining them are registered to be pickled by value, so their
functions travel with each task and executors need only pyspark, pandas and
numpy installed, not this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
