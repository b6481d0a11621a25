"""Ship modules whose functions run inside Python workers.

Executors may not have this package installed. Registering a module for
pickling by value sends its functions' code with each task instead of a
reference to an importable name.
"""

from __future__ import annotations

import sys


def ship_with_tasks(module_name: str) -> None:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
