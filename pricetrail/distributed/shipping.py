"""Serialization of small Python helpers for executors that do not have this package installed."""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle

_Function = TypeVar("_Function", bound=Callable)


def runs_on_executors(function: _Function) -> _Function:
    """Register the module of `function` to be pickled by value.

    The function may depend on installed libraries and its own module, but not on other modules in this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
