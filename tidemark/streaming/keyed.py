"""Recursive filters over a stream, restarted at the earliest period that changed.

A filter walks a key's periods in order and carries a few numbers from one to the next. Each key (a series or an instrument) keeps its
periods in Spark's state store as a map of pages, a page being a fixed span of periods with the numbers carried out of it. When a
late or revised value arrives, the filter restarts there with what the page before carried out. It goes on only until a page
carries out the same numbers as before. Pages before the change are neither read nor written, and only recomputed rows are emitted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

Carry = tuple[float, ...]
#: ``step(carry, period, value)`` gives the next carry and the results it settles, each a tuple that starts with its period.
Step = Callable[[Carry, int, float], tuple[Carry, list[tuple]]]

_COLUMNS = ["period", "released_at", "release", "value"]


def _latest(rows: np.ndarray) -> np.ndarray:
    """One row per period: the latest release, then the highest number."""
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    return rows[np.append(rows[1:, 0] != rows[:-1, 0], True)]


class _PagedFilter(StatefulProcessor):
    def __init__(self, key: str, names: list[str], step: Step, start: Carry, page: int):
        self.key, self.names, self.step, self.start, self.size = key, names, step, start, page

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pages = handle.getMapState("pages", "page int", "rows binary, carry binary")
        self.span = handle.getValueState("span", "first int, last int")

    def _load(self, page: int, stored: range) -> tuple[np.ndarray, bytes | None]:
        """The rows of a page and what it carried out. Outside the span stored so far there is no page to ask for."""
        if page not in stored or not self.pages.containsKey((page,)):
            return np.zeros((0, 4)), None
        rows, carry = self.pages.getValue((page,))
        return np.frombuffer(rows).reshape(-1, 4), carry

    def _carried_into(self, page: int, first: int) -> Carry:
        for before in range(page - 1, first - 1, -1):
            if self.pages.containsKey((before,)):
                return tuple(np.frombuffer(self.pages.getValue((before,))[1]))
        return self.start

    def _merge(self, new: np.ndarray, stored: range) -> tuple[dict[int, tuple[np.ndarray, bytes | None]], dict[int, int]]:
        """The touched pages with their new rows and what they carried out before, and the first changed period of each that has one."""
        touched, changed = {}, {}
        page_of = (new[:, 0] // self.size).astype(int)
        for page in np.unique(page_of).tolist():
            held, carry = self._load(page, stored)
            rows = new[page_of == page]
            if len(held):
                rows = _latest(np.concatenate([held, rows]))
            touched[page] = rows, carry
            values = dict(held[:, [0, 3]].tolist())
            differs = [int(period) for period, value in rows[:, [0, 3]].tolist() if values.get(period) != value]
            if differs:
                changed[page] = differs[0]
        return touched, changed

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        first, last = self.span.get() if self.span.exists() else (0, -1)
        stored = range(first, last + 1)
        touched, changed = self._merge(_latest(np.concatenate([batch[_COLUMNS].to_numpy(dtype=float) for batch in rows])), stored)
        first, last = min([*stored[:1], *touched]), max([*stored[-1:], *touched])
        self.span.update((first, last))
        for page in touched.keys() - changed.keys():
            # A newer release of the same value: nothing to recompute.
            held, carry = touched[page]
            self.pages.updateValue((page,), (held.tobytes(), carry))
        results = {}
        while changed:
            page = min(changed)
            since, carry = changed[page], self._carried_into(page, first)
            while page <= last:
                held, before = touched[page] if page in touched else self._load(page, stored)
                for period, _, _, value in held.tolist():
                    carry, settled = self.step(carry, int(period), value)
                    if period >= since:
                        results.update((row[0], row) for row in settled)
                changed.pop(page, None)
                if len(held):
                    after = np.array(carry, dtype=float).tobytes()
                    self.pages.updateValue((page,), (held.tobytes(), after))
                    if after == before:
                        break
                page += 1
        out = pd.DataFrame([results[period] for period in sorted(results)], columns=self.names)
        out.insert(0, self.key, key[0])
        yield out

    def close(self) -> None:
        pass


def filter_stream(events: DataFrame, key: str, step: Step, start: Carry, results: str, page: int) -> DataFrame:
    """Run a filter over a stream of ``key``, ``period``, ``value``, ``released_at`` (a number) and ``release``, in any order.

    Of several rows of a period the latest counts. ``results`` names and types the columns after ``period`` that ``step`` settles. Emits
    the key's recomputed rows; a later micro-batch's row replaces an earlier one of the same period.
    """
    schema = f"period int, {results}"
    names = [column.split()[0] for column in schema.split(", ")]
    return events.select(key, *_COLUMNS).groupBy(key).transformWithStateInPandas(
        _PagedFilter(key, names, step, start, page), f"{key} long, {schema}", "Update", "None")
