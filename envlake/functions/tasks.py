"""Shipping task-side Python code to executors.

Functions that run inside tasks (Arrow UDFs, grouped-map functions, stream batch handlers) are
pickled by value rather than by module name, so executors run them without having this package
installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
