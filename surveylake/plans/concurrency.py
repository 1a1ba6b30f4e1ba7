"""Submitting independent Spark jobs side by side."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")
R = TypeVar("R")

# Jobs submitted at once; each job still spreads over the whole cluster.
MAX_CONCURRENT_JOBS = 8


def run_concurrently(fn: Callable[[T], R], items: Iterable[T], max_jobs: int = MAX_CONCURRENT_JOBS) -> list[R]:
    """``[fn(x) for x in items]``, with each call's Spark jobs submitted from its own thread.

    Spark schedules jobs from several threads of one application together,
    so independent small jobs (one edition, one report table) overlap instead
    of running one after another. Results keep the order of ``items``; the
    first failure is raised.
    """
    items: Sequence[T] = list(items)
    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(max_jobs, len(items))) as pool:
        return list(pool.map(fn, items))
