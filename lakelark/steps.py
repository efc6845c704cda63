"""Independent steps of a job, run side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

#: Steps that hand jobs to Spark at the same time.
AT_ONCE = 4


def try_all(job: str, steps: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Results of all steps by name.  Every step is tried; if any failed, the job fails afterwards."""
    with ThreadPoolExecutor(AT_ONCE) as pool:
        running = {name: pool.submit(step) for name, step in steps.items()}
    errors = {name: e for name, r in running.items() if (e := r.exception())}
    if errors:
        raise RuntimeError(f"{job} failed for " + "; ".join(f"{name}: {e}" for name, e in errors.items()))
    return {name: r.result() for name, r in running.items()}
