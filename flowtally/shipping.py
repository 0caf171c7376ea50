"""Shipping Python task code to executors.

Only a few steps run Python inside tasks (Arrow-batched ``mapInPandas`` and
``applyInPandas`` functions). Their modules are registered to be pickled by
value, so executors run them without the package being installed there.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
