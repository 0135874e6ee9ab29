"""A priority queue that bounds the items held in memory by spilling sorted runs to disk."""

import heapq
import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from itertools import batched, chain, count

_ITEMS_PER_READ = 256
_RUNS_PER_MERGE = 16


class SpillingQueue:
    """An unbounded priority queue that returns tuples in ascending order.

    A full heap is spilled as a sorted run, and runs at the same merge level are merged to limit
    the number of open files. Like Spark's own spills, runs go to the executor's scratch space. They
    are anonymous temporary files that are removed when the task ends; a retry creates its own.
    """

    def __init__(self, most_in_memory: int) -> None:
        self._most_in_memory = most_in_memory
        self._heap: list[tuple] = []
        # One entry per run: (smallest item, tie-breaker, merge level, remaining items).
        self._runs: list[tuple[tuple, int, int, Iterator[tuple]]] = []
        self._numbers = count()

    def __bool__(self) -> bool:
        return bool(self._heap or self._runs)

    def push(self, item: tuple) -> None:
        """Add an item."""
        heapq.heappush(self._heap, item)
        if len(self._heap) > self._most_in_memory:
            items, self._heap = sorted(self._heap), []
            self._spill(items, merges=0)

    def least(self) -> tuple:
        """Return the smallest item without removing it."""
        return self._runs[0][0] if self._is_least_in_a_run() else self._heap[0]

    def pop(self) -> tuple:
        """Remove and return the smallest item."""
        if not self._is_least_in_a_run():
            return heapq.heappop(self._heap)
        item, _, merges, remaining = heapq.heappop(self._runs)
        self._enlist(remaining, merges)
        return item

    def _is_least_in_a_run(self) -> bool:
        return bool(self._runs) and not (
            self._heap and self._heap[0] <= self._runs[0][0]
        )

    def _enlist(self, run: Iterator[tuple], merges: int) -> None:
        if (head := next(run, None)) is not None:
            heapq.heappush(self._runs, (head, next(self._numbers), merges, run))

    def _spill(self, items: Iterable[tuple], merges: int) -> None:
        self._enlist(_spill_to_disk(items), merges)
        level_runs = [run for run in self._runs if run[2] == merges]
        if len(level_runs) == _RUNS_PER_MERGE:
            self._runs = sorted(run for run in self._runs if run[2] != merges)
            self._spill(
                heapq.merge(*(chain([run[0]], run[3]) for run in level_runs)),
                merges + 1,
            )


def _spill_to_disk(items: Iterable[tuple]) -> Iterator[tuple]:
    scratch_dir = os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0]
    with tempfile.TemporaryFile(dir=scratch_dir or None) as file:
        for chunk in batched(items, _ITEMS_PER_READ):
            pickle.dump(chunk, file)
        del items
        end_offset = file.tell()
        file.seek(0)
        while file.tell() < end_offset:
            yield from pickle.load(file)
