"""Serialize this package's Python helpers so executors can run them without installing it."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, not by reference, so tasks include their code."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
