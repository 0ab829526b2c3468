"""State that outlives a task in a Python worker process."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Hashable
from typing import Any


def worker_state(key: Hashable, build: Callable[[], Any]) -> Any:
    """The object made by ``build`` on first use in this worker process, then reused.

    The package's functions are shipped by value, so their module globals
    start afresh with every task; a module registered by name stays as long
    as the worker.  Losing it with an executor only costs building it again.
    One object per kind is kept: a new key replaces the older one.
    """
    module = sys.modules.setdefault("beamline_worker_state", types.ModuleType("beamline_worker_state"))
    kind = key[0] if isinstance(key, tuple) else key
    held = module.__dict__.get(kind)
    if held is None or held[0] != key:
        held = (key, build())
        module.__dict__[kind] = held
    return held[1]
