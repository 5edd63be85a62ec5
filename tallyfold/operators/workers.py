"""Reduce Python worker GC overhead for algorithms that run many short tasks."""

from __future__ import annotations

import gc
import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def gc_freeze_imports() -> None:
    """Exclude a worker's already loaded objects from the garbage collection after each task.

    Traversing NumPy, pandas and Spark objects takes longer than a short task itself. Each worker
    freezes only once, so objects created by later tasks are still collected.
    """
    if not gc.get_freeze_count():
        gc.collect()
        gc.freeze()
