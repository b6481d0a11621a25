"""Objects that a Python worker builds once and keeps for its later tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable
from typing import Any

from landfall._shipping import ship_with_tasks

ship_with_tasks(__name__)


def kept(name: str, make: Callable[[], Any]) -> Any:
    """The worker's object of this name, made on first use.

    Function code travels with each task and brings fresh module globals, so the
    objects live in a module entry of their own.
    """
    store = sys.modules.setdefault("_landfall_worker_store", types.ModuleType("_landfall_worker_store"))
    if not hasattr(store, name):
        setattr(store, name, make())
    return getattr(store, name)
