"""Deadlines of sustained rises, worked out range by range.

What a range of a sensor's time does to a deadline that comes in from earlier is a small table: up to which incoming
deadline which one goes out. Such tables combine in order, so a hot sensor's ranges are worked through side by side, and a rise
of any length and density costs a few array steps for each reading.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors run this module's code; ship it with the pickled functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NONE = -(2**63)


class _Range:
    """One sensor's resets and rises in a range of time, in order.

    Without a deadline, the first rise from a place on sets one. It ends at the first row later than it, or with a reset
    until then; ``free[i]`` is the place from which a deadline set at ``i`` is gone.
    """

    def __init__(self, rows: pa.Table, duration: int):
        order = np.lexsort((rows["seq"].to_numpy(), rows["timestamp"].to_numpy()))
        self.times = rows["timestamp"].to_numpy()[order]
        resets = rows["is_reset"].to_numpy(zero_copy_only=False)[order]
        places, self.end = np.arange(len(order)), len(order)
        self.next_reset = self._next(resets, places)
        self.next_rise = self._next(~resets, places)
        self.deadlines = self.times + duration
        self.passed = np.searchsorted(self.times, self.deadlines, side="right")
        self.free = np.minimum(self.passed, self.next_reset[:-1] + 1)

    def _next(self, wanted: np.ndarray, places: np.ndarray) -> np.ndarray:
        """For each place, and the end, the first wanted one from there on."""
        found = np.where(wanted, places, self.end)
        return np.append(np.minimum.accumulate(found[::-1])[::-1], self.end)

    def entry(self, deadline: int) -> int:
        """The place from which an incoming deadline is gone; beyond the end if it outlasts the range."""
        if deadline == _NONE:
            return 0
        passed, reset = int(np.searchsorted(self.times, deadline, side="right")), int(self.next_reset[0])
        return reset + 1 if reset < passed else passed if passed < self.end else self.end + 1

    def outgoing(self, places: np.ndarray) -> np.ndarray:
        """The deadline that leaves the range for each place from which none is set."""
        if not self.end:
            return np.full(len(places), _NONE)
        # Follow rises to the next rise after their deadline, twice as far with each step.
        rises = np.append(self.next_rise[self.free], self.end)
        cancelled = self.next_reset[:-1] < self.passed
        leaves = ~cancelled & (self.passed == self.end)
        hop = np.where(np.append(leaves, True), np.arange(self.end + 1), rises)
        while True:
            further = hop[hop]
            if np.array_equal(further, hop):
                break
            hop = further
        last = hop[self.next_rise[places]]
        return np.where(last < self.end, np.append(self.deadlines, _NONE)[last], _NONE)

    def fired(self, deadline: int) -> tuple[list[int], int]:
        """Deadlines that pass within the range, and the one that leaves it."""
        place, alerts = self.entry(deadline), []
        if place > self.end:
            return alerts, deadline
        if deadline != _NONE and self.next_reset[0] >= place:
            alerts.append(deadline)
        # Views give plain numbers one at a time, without a second copy of the range.
        next_rise, passed, next_reset, free, deadlines = (
            x.data for x in (self.next_rise, self.passed, self.next_reset, self.free, self.deadlines)
        )
        while (rise := next_rise[place]) < self.end:
            if next_reset[rise] >= passed[rise]:
                if passed[rise] == self.end:
                    return alerts, deadlines[rise]
                alerts.append(deadlines[rise])
            place = free[rise]
        return alerts, _NONE


def _whole_sensors(rows: pa.Table, duration: int) -> pa.Table:
    """Alerts of sensors whose rows are all here.

    The sensors are laid end to end on one clock, on which a silence longer than a deadline counts as just longer: what is
    pending at a sensor's end passes with the next one's first row, and no deadline is carried over.
    """
    ids = rows["id"].combine_chunks().dictionary_encode()
    sensor, times = ids.indices.to_numpy(), rows["timestamp"].to_numpy()
    order = np.lexsort((rows["seq"].to_numpy(), times, sensor))
    sensor, times = sensor[order], times[order]
    steps = np.diff(times, prepend=times[:1])
    silent = (steps < 0) | (steps > duration) | (np.diff(sensor, prepend=sensor[:1]) != 0)
    clock = np.cumsum(np.where(silent, duration + 1, steps))
    resets = rows["is_reset"].to_numpy()[order]
    line = pa.table({"timestamp": clock, "seq": np.arange(len(clock)), "is_reset": resets})
    alerts, pending = _Range(line, duration).fired(_NONE)
    fired = np.array(alerts + ([pending] if pending != _NONE else []), np.int64)
    rise = np.searchsorted(clock, fired - duration)
    return pa.table({"id": ids.dictionary.take(pa.array(sensor[rise])), "alert_ts": pa.array(times[rise] + duration)})


def _alerts(ids: pa.ChunkedArray, times: list[int]) -> pa.Table:
    return pa.table({"id": pa.array([ids[0].as_py()] * len(times), pa.string()), "alert_ts": pa.array(times, pa.int64())})


def rise_deadlines(events: DataFrame, duration_ms: int, groups: int) -> DataFrame:
    """``id, alert_ts`` of every deadline that passes without a reset.

    ``events`` has ``id``, ``timestamp``, ``seq`` and ``is_reset``; all other rows are rises. Sensors are dealt to ``groups``
    tables, each whole, since handing over a table costs far more than working through a sensor's few rows.
    """
    dealt = events.select("id", "timestamp", "seq", "is_reset", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"))
    return dealt.groupBy("group").applyInArrow(lambda rows: _whole_sensors(rows, duration_ms), "id string, alert_ts bigint")


def rise_deadlines_by_range(events: DataFrame, duration_ms: int) -> DataFrame:
    """As :func:`rise_deadlines`, for sensors with too many rows for one task: ``events`` also has ``range`` (of time, ascending)."""
    ranges, found = events.groupBy("id", "range"), "id string, alert_ts bigint"

    def summary(rows: pa.Table) -> pa.Table:
        part = _Range(rows, duration_ms)
        # A deadline from before the range is at most ``duration_ms`` after its first row.
        reach = int(np.searchsorted(part.times, part.times[0] + duration_ms, side="right"))
        places = np.arange(min(reach, int(part.next_reset[0]) + 1) + 1)
        out = part.outgoing(np.minimum(places, part.end))
        row = {"id": rows["id"][0].as_py(), "range": rows["range"][0].as_py(), "reset": int(part.next_reset[0]), "size": part.end}
        return pa.Table.from_pylist([row | {"times": part.times[:reach].tolist(), "outgoing": out.tolist()}], _SUMMARY)

    def combine(rows: pa.Table) -> pa.Table:
        """The deadline that each of a sensor's ranges begins with, and as the last row the one left at the end."""
        deadline, entries = _NONE, []
        for row in sorted(rows.to_pylist(), key=lambda r: r["range"]):
            entries.append((row["range"], deadline))
            passed = int(np.searchsorted(row["times"], deadline, side="right")) if deadline != _NONE else 0
            place = row["reset"] + 1 if deadline != _NONE and row["reset"] < passed else passed
            if deadline == _NONE or place < row["size"] or row["reset"] < passed:
                deadline = row["outgoing"][place]
        entries.append((None, deadline))
        ids = [rows["id"][0].as_py()] * len(entries)
        return pa.table({"id": ids, "range": pa.array([r for r, _ in entries], pa.int64()), "deadline": pa.array([d for _, d in entries], pa.int64())})

    def resumed(rows: pa.Table, entry: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({"id": pa.array([], pa.string()), "alert_ts": pa.array([], pa.int64())})
        return _alerts(rows["id"], _Range(rows, duration_ms).fired(entry["deadline"][0].as_py())[0])

    summaries = ranges.applyInArrow(summary, "id string, range bigint, reset bigint, size bigint, times array<bigint>, outgoing array<bigint>")
    entries = summaries.groupBy("id").applyInArrow(combine, "id string, range bigint, deadline bigint")
    within = ranges.cogroup(entries.where("range IS NOT NULL").groupBy("id", "range")).applyInArrow(resumed, found)
    left = entries.where(F.col("range").isNull() & (F.col("deadline") != _NONE))
    return within.unionByName(left.select("id", F.col("deadline").alias("alert_ts")))


_SUMMARY = pa.schema(
    [("id", pa.string()), ("range", pa.int64()), ("reset", pa.int64()), ("size", pa.int64()), ("times", pa.list_(pa.int64())), ("outgoing", pa.list_(pa.int64()))]
)
