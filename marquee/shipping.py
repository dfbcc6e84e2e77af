"""Ship Python task code with the task itself.

Modules that define code run inside Spark tasks (Arrow UDFs, ``mapInPandas``
functions) register themselves here, so their functions are pickled by value
and executors need not have this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
