"""Stateful stream processors for ``transformWithStateInPandas``.

Spark hands a key's rows of one micro-batch to ``handleInputRows`` in one or more chunks
and in no particular order, so each processor gathers the chunks and sorts them before
touching its state. Event-time processors hold rows until the watermark passes them and then settle them in
event-time order, so that a timer never sees state that a later row already changed.
"""

from __future__ import annotations

import sys
import zlib

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.streaming.stateful_processor import StatefulProcessor
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tidewatch.sinks.tables import ACCEPTED
from tidewatch.streaming.packing import read_rows, write_rows

# Executors run this module's code; ship it with the pickled functions, so workers need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


LATE = "late"

POINT = np.dtype([("seq", "<i8"), ("reading", "<f4")])
VERDICT = np.dtype([("seq", "<i8"), ("temperature", "<f4"), ("changes", "<f4"), ("revision", "<i8")])
_BLOCK = np.dtype([("block", "<i8"), ("first", POINT), ("last", POINT)])


def _sorted_points(chunks: list[np.ndarray]) -> np.ndarray:
    """Readings of ``chunks`` in arrival order, one for each arrival number."""
    points = np.concatenate([np.empty(0, POINT), *chunks])
    return points[np.unique(points["seq"], return_index=True)[1]]


def _write_entries(entries: dict) -> bytes:
    """Tuples of plain values by key, as one binary value."""
    columns = zip(*((key, *entry) for key, entry in entries.items()))
    return write_rows(pa.record_batch({str(i): pa.array(column) for i, column in enumerate(columns)})) if entries else b""


def _read_entries(packed: bytes) -> dict:
    if not packed:
        return {}
    keys, *columns = (column.to_pylist() for column in read_rows(packed).columns)
    return dict(zip(keys, zip(*columns)))


def _by_sensor(rows: Iterator[pd.DataFrame]) -> dict:
    """The packed values of each ``id`` in all chunks, joined."""
    packed = {}
    for rows_read in rows:
        for sensor, value in zip(rows_read["id"].tolist(), rows_read["packed"]):
            packed.setdefault(sensor, []).append(value)
    return {sensor: b"".join(values) for sensor, values in packed.items()}


class FluctuationProcessor(StatefulProcessor):
    """Per-sensor fluctuation alerts in arrival order, whatever order the rows are read in.

    A reading alerts when it differs from the sensor's previous one by more than ``threshold`` in 32-bit float. The
    first reading is compared with 0.0, or never alerts with ``skip_first``. Input rows must have a non-null reading
    (a NaN here is a real NaN reading), packed as ``POINT`` records; verdicts come out packed as ``VERDICT`` records.

    State keeps each sensor's readings in arrival order, 12 bytes each. A row that is read after a later one takes its
    place between its neighbours, and the verdict on the reading behind it is given again: of those on a ``seq``, the one
    with the largest ``revision`` holds, and ``changes`` that are NaN withdraw an alert. The newest readings lie in the sensor's entry itself, earlier ones in blocks of
    ``block_size`` that are only read when a row belongs there; rows that come in order touch no block. A state key stands for a
    group of sensors, whose entries lie on ``pages`` that are read and written whole: state calls are bounded however many
    sensors there are, and a small batch rewrites only the pages that it has news for.
    """

    def __init__(self, threshold: float = 10.0, skip_first: bool = False, block_size: int = 4096, pages: int = 32):
        self.threshold = np.float32(threshold)
        self.start = np.float32(np.nan if skip_first else 0.0)
        self.block_size, self.pages = block_size, pages

    def init(self, handle) -> None:
        block, sensor = StructField("block", LongType()), StructField("id", StringType())
        self.sensors = handle.getMapState(
            "sensors", StructType([StructField("page", LongType())]), StructType([StructField("sensors", BinaryType())])
        )
        self.blocks = handle.getMapState("readings", StructType([sensor, block]), StructType([StructField("points", BinaryType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        news, told = {}, []
        for sensor, packed in _by_sensor(rows).items():
            news.setdefault(zlib.crc32(sensor.encode()) % self.pages, {})[sensor] = np.frombuffer(packed, POINT)
        for page, fresh in news.items():
            stored = self.sensors.getValue((page,))
            sensors, revised = _read_entries(stored[0] if stored else b""), False
            for sensor, points in fresh.items():
                known = sensors.get(sensor, (0, b"", b""))
                verdicts, sensors[sensor] = self._take(sensor, points, *known)
                revised |= sensors[sensor][0] != known[0]
                if len(verdicts):
                    told.append((sensor, verdicts.tobytes()))
            if revised:
                self.sensors.updateValue((page,), (_write_entries(sensors),))
        if told:
            yield pd.DataFrame(told, columns=["id", "packed"])

    def _take(self, sensor: str, fresh: np.ndarray, revision: int, blocks: bytes, tail: bytes) -> tuple[np.ndarray, tuple]:
        """Add readings of ``sensor`` to its entry; returns the verdicts that they bring and the new entry."""
        entry = revision, blocks, tail
        fresh = _sorted_points([fresh])
        blocks, tail = np.frombuffer(blocks, _BLOCK), np.frombuffer(tail, POINT)
        starts = np.concatenate([blocks["first"]["seq"], tail["seq"][:1]])
        owner = np.maximum(np.searchsorted(starts, fresh["seq"], side="right") - 1, 0)
        touched = {int(b): tail if b == len(blocks) else self._load(sensor, blocks[b]["block"]) for b in np.unique(owner)}
        fresh, owner = self._unseen(fresh, owner, touched)
        if not len(fresh):
            return np.empty(0, VERDICT), entry
        known = _sorted_points([*touched.values(), *self._borders(blocks, tail, touched)])
        verdicts = self._verdicts(known, fresh)
        merged = {b: _sorted_points([points, fresh[owner == b]]) for b, points in touched.items()}
        verdicts["revision"] = revision + 1
        return verdicts, (revision + 1, *self._store(sensor, blocks, tail, merged))

    def _load(self, sensor: str, block) -> np.ndarray:
        return np.frombuffer(self.blocks.getValue((sensor, int(block)))[0], POINT)

    @staticmethod
    def _unseen(fresh: np.ndarray, owner: np.ndarray, touched: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        seen = np.concatenate([points["seq"] for points in touched.values()])
        new = ~np.isin(fresh["seq"], seen)
        return fresh[new], owner[new]

    @staticmethod
    def _borders(blocks: np.ndarray, tail: np.ndarray, touched: dict[int, np.ndarray]) -> list[np.ndarray]:
        """The readings just before and after each touched block."""
        borders = []
        for b in touched:
            if b > 0:
                borders.append(blocks["last"][b - 1 : b])
            if b < len(blocks):
                borders.append(blocks["first"][b + 1 : b + 2] if b + 1 < len(blocks) else tail[:1])
        return borders

    def _verdicts(self, known: np.ndarray, fresh: np.ndarray) -> np.ndarray:
        """Alerts among ``fresh``, and new verdicts on known readings that now follow a fresh one."""
        points = np.concatenate([known, fresh])
        order = np.argsort(points["seq"])
        points, is_new = points[order], order >= len(known)
        readings = np.concatenate([[self.start], points["reading"]]).astype(np.float32)
        changes = np.abs(readings[1:] - readings[:-1])
        # Position (in readings) of the last known reading before each point: 0 is the starting value.
        known_before = np.maximum.accumulate(np.concatenate([[0], np.where(is_new, 0, np.arange(1, len(points) + 1))]))[:-1]
        alerts, alerted = changes > self.threshold, np.abs(readings[1:] - readings[known_before]) > self.threshold
        follows_new = ~is_new & np.concatenate([[False], is_new[:-1]])
        told = (is_new & alerts) | (follows_new & (alerts | alerted))
        verdicts = np.zeros(int(told.sum()), VERDICT)
        verdicts["seq"], verdicts["temperature"] = points["seq"][told], points["reading"][told]
        verdicts["changes"] = np.where(alerts, changes, np.float32(np.nan))[told]
        return verdicts

    def _store(self, sensor: str, blocks: np.ndarray, tail: np.ndarray, merged: dict[int, np.ndarray]) -> tuple[bytes, bytes]:
        """Write changed blocks, those that grew too large in pieces; returns the new list of blocks and the newest readings."""
        size, next_block = self.block_size, int(blocks["block"].max()) + 1 if len(blocks) else 0
        entries = []
        for b in range(len(blocks) + 1):
            if b not in merged:
                entries.append(blocks[b : b + 1])
                continue
            points, newest = merged[b], b == len(blocks)
            cuts = range(0, len(points), size) if len(points) > 2 * size else [0]
            pieces = [points[c:d] for c, d in zip(cuts, [*cuts[1:], len(points)])]
            if newest:
                tail = pieces.pop()
            for i, piece in enumerate(pieces):
                block = int(blocks[b]["block"]) if i == 0 and not newest else next_block
                next_block += block == next_block
                self.blocks.updateValue((sensor, block), (piece.tobytes(),))
                entries.append(np.array([(block, piece[0], piece[-1])], _BLOCK))
        return np.concatenate([np.empty(0, _BLOCK), *entries]).tobytes(), tail.tobytes()

    def close(self) -> None:
        pass


_RANGE = np.dtype([("first", "<i8"), ("last", "<i8")])


def _add_places(seen: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted ``places`` are not in the ranges ``seen``, and the ranges with them."""
    at = np.searchsorted(seen["first"], places, side="right") - 1
    fresh = (at < 0) | (seen["last"][np.maximum(at, 0)] < places) if len(seen) else np.ones(len(places), bool)
    if not fresh.any():
        return fresh, seen
    added = np.empty(int(fresh.sum()), _RANGE)
    added["first"] = added["last"] = places[fresh]
    ranges = np.concatenate([seen, added])
    ranges = ranges[np.argsort(ranges["first"], kind="stable")]
    opens = np.concatenate([[True], ranges["first"][1:] > ranges["last"][:-1] + 1])
    merged = ranges[opens]
    merged["last"] = ranges["last"][np.append(np.flatnonzero(opens)[1:] - 1, len(ranges) - 1)]
    return fresh, merged


class FirstArrivalProcessor(StatefulProcessor):
    """Passes the first row of each number and drops its copies, whenever they come.

    Input rows are packed and have a column ``place``: the number, made dense for its key. State holds the places seen as ranges,
    in blocks of ``block_size`` places: neighbouring numbers melt into one range, so state grows with the gaps between
    numbers instead of with the rows. A batch reads and writes each block that its rows fall into once, as every call to the
    state store costs as much as handling many rows.
    """

    def __init__(self, block_size: int = 1 << 20):
        self.block_size = block_size

    def init(self, handle) -> None:
        self.blocks = handle.getMapState(
            "seen", StructType([StructField("block", LongType())]), StructType([StructField("ranges", BinaryType())])
        )

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        known, changed = {}, set()
        for rows_read in rows:
            packs = [read_rows(packed) for packed in rows_read["packed"]]
            places = np.concatenate([pack.column("place").to_numpy() for pack in packs])
            new, first = np.unique(places, return_index=True)
            blocks, starts = np.unique(new // self.block_size, return_index=True)
            passes = np.zeros(len(places), bool)
            for block, start, end in zip(blocks.tolist(), starts, [*starts[1:], len(new)]):
                if block not in known:
                    stored = self.blocks.getValue((block,))
                    known[block] = np.frombuffer(stored[0] if stored else b"", _RANGE)
                fresh, known[block] = _add_places(known[block], new[start:end])
                passes[first[start:end]] = fresh
                if fresh.any():
                    changed.add(block)
            ends = np.cumsum([len(pack) for pack in packs])
            kept = [passes[end - len(pack) : end] for pack, end in zip(packs, ends)]
            out = [
                packed if keep.all() else write_rows(pack.filter(pa.array(keep)))
                for packed, pack, keep in zip(rows_read["packed"], packs, kept)
                if keep.any()
            ]
            if out:
                yield pd.DataFrame({"packed": out})
        for block in sorted(changed):
            self.blocks.updateValue((block,), (known[block].tobytes(),))

    def close(self) -> None:
        pass


_ANCIENT = -(2**62)
ROW = np.dtype([("seq", "<i8"), ("timestamp", "<i8"), ("reading", "<f4")])


_SENSORS_STATE = StructType([StructField("done", LongType()), StructField("timer", LongType()), StructField("sensors", BinaryType())])


class EventTimeProcessor(StatefulProcessor):
    """Holds each sensor's rows until the watermark has passed them; rows behind it go to a side output.

    The watermark column is dropped before the operator, so Spark hands over every row and this class decides which
    are late: those behind the watermark of their micro-batch. Late rows never change a result that was given. They are
    emitted as they came with ``outcome`` ``late``, results with ``outcome`` ``accepted``, so both together account for
    every input row. Copies are removed before. Rows come and late rows go packed as ``ROW`` records, results as records of
    ``result``.

    A state key stands for a group of sensors, as every call to the state store costs as much as settling many of them: one
    read, one write and one timer serve the whole group. Subclasses keep a sensor's open rows or partial results as packed
    NumPy records in ``open``. Sensors with nothing new and nothing due are carried over as they are, and one that is back
    in its ``initial`` state takes no room.
    """

    result: np.dtype
    initial: tuple = ()

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("sensors", _SENSORS_STATE)

    def step(self, fresh: np.ndarray, done: int, kept: bytes, memory: tuple) -> tuple[np.ndarray, int | None, bytes, tuple]:
        """Take on-time rows of one sensor and settle everything before ``done``.

        Returns results, the next event time to wake up at, open records and memory.
        """
        raise NotImplementedError

    def is_late(self, rows: np.ndarray, done: int) -> np.ndarray:
        return rows["timestamp"] < done

    def _advance(self, fresh: dict, watermark: int, fired: bool) -> Iterator[pd.DataFrame]:
        done, timer, packed = self.state.get() or (_ANCIENT, None, b"")
        done = max(done, watermark or _ANCIENT)  # a watermark of 0 means that no time is known yet
        sensors, out = _read_entries(packed), []
        due = [sensor for sensor, (wake, *_) in sensors.items() if wake is not None and wake <= done and sensor not in fresh]
        for sensor in [*fresh, *due]:
            rows = np.frombuffer(fresh.get(sensor, b""), ROW)
            _, kept, *memory = sensors.pop(sensor, (None, b"", *self.initial))
            late = self.is_late(rows, done)
            results, wake, kept, memory = self.step(rows[~late], done, kept, tuple(memory))
            if kept or wake is not None or memory != self.initial:
                sensors[sensor] = (wake, kept, *memory)
            out += [(sensor, outcome, found.tobytes()) for outcome, found in ((ACCEPTED, results), (LATE, rows[late])) if len(found)]
        timer = self._set_timer(None if fired else timer, min((s[0] for s in sensors.values() if s[0] is not None), default=None))
        self.state.update((done, timer, _write_entries(sensors)))
        if out:
            yield pd.DataFrame(out, columns=["id", "outcome", "packed"])

    def _set_timer(self, current: int | None, wanted: int | None) -> int | None:
        if wanted != current:
            if current is not None:
                self.handle.deleteTimer(current)
            if wanted is not None:
                self.handle.registerTimer(wanted)
        return wanted

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        yield from self._advance(_by_sensor(rows), timerValues.getCurrentWatermarkInMs(), False)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._advance({}, timerValues.getCurrentWatermarkInMs(), True)

    def close(self) -> None:
        pass


def _settled(kept: bytes, fresh: np.ndarray, done: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows before ``done`` in (timestamp, seq) order, and the rows that stay open."""
    rows = np.concatenate([np.frombuffer(kept, ROW), fresh])
    due = rows["timestamp"] < done
    final = rows[due]
    return final[np.lexsort((final["seq"], final["timestamp"]))], rows[~due]


def _wake(rows: np.ndarray, *times: int | None) -> int | None:
    """The watermark at which the first open row or one of ``times`` is settled."""
    candidates = [int(t) for t in times if t is not None] + ([int(rows["timestamp"].min())] if len(rows) else [])
    return min(candidates) + 1 if candidates else None


class IdleCountProcessor(EventTimeProcessor):
    """Lifetime event counts per source, emitted after ``gap_ms`` of event-time quiet.

    Each event adds one to a count that is never reset; when no event follows within ``gap_ms``, the count is emitted
    with ``fired_at = last event time + gap_ms``.
    """

    result = np.dtype([("num", "<i8"), ("fired_at", "<i8")])
    initial = (0, None)  # count, quiet_at

    def __init__(self, gap_ms: int = 60_000):
        self.gap = int(gap_ms)

    def step(self, fresh, done, kept, memory):
        count, quiet_at = memory  # quiet_at: when the last event's silence is long enough, null once reported
        final, rest = _settled(kept, fresh, done)
        ends = final["timestamp"] + self.gap
        if quiet_at is not None:
            ends = np.concatenate([[quiet_at], ends])
        counts = count + len(final) - np.arange(len(ends))[::-1]
        quiet = ends < np.append(ends[1:] - self.gap, [done] * min(1, len(ends)))
        if len(ends):
            quiet_at = None if quiet[-1] else int(ends[-1])
        results = np.empty(int(quiet.sum()), self.result)
        results["num"], results["fired_at"] = counts[quiet], ends[quiet]
        return results, _wake(rest, quiet_at), rest.tobytes(), (int(count + len(final)), quiet_at)


class RisingProcessor(EventTimeProcessor):
    """Sustained-rise alerts per sensor with an event-time deadline.

    Rows are settled in (timestamp, seq) order: a deadline strictly before a row fires first; a reset (previous 0.0, or a
    fall) cancels the deadline; a rise with no deadline sets ``timestamp + duration``. Input rows must have a non-null
    reading.
    """

    result = np.dtype([("alert_ts", "<i8")])
    initial = (0.0, None)  # previous, deadline

    def __init__(self, duration_ms: int = 1000):
        self.duration = int(duration_ms)

    def step(self, fresh, done, kept, memory):
        previous, deadline = memory
        final, rest = _settled(kept, fresh, done)
        before = np.concatenate([[np.float32(previous)], final["reading"][:-1]]) if len(final) else final["reading"]
        resets = (before == 0.0) | (final["reading"] < before)
        rises = ~resets & (final["reading"] > before)
        matters = resets | rises
        alerts = []
        for ts, reset in zip(final["timestamp"][matters].tolist(), resets[matters].tolist()):
            if deadline is not None and deadline < ts:
                alerts.append(deadline)
                deadline = None
            if reset:
                deadline = None
            elif deadline is None:
                deadline = ts + self.duration
        if deadline is not None and deadline < done:
            alerts.append(deadline)
            deadline = None
        if len(final):
            previous = float(final["reading"][-1])
        return np.array(alerts, np.int64).view(self.result), _wake(rest, deadline), rest.tobytes(), (previous, deadline)


_WINDOW = np.dtype([("start", "<i8"), ("n", "<i8"), ("low", "<f4"), ("high", "<f4")])


class WindowProcessor(EventTimeProcessor):
    """Count, smallest and largest reading of tumbling windows, each emitted once when the watermark reaches its end.

    State holds one small record for each open window. A row is late only when its window has been emitted.
    """

    result = np.dtype([("window_start", "<i8"), ("window_end", "<i8"), ("n", "<i8"), ("min_reading", "<f4"), ("max_reading", "<f4")])

    def __init__(self, size_ms: int = 10_000, offset_ms: int = 1000):
        self.size, self.offset = int(size_ms), int(offset_ms)

    def _start(self, timestamps: np.ndarray) -> np.ndarray:
        return timestamps - (timestamps - self.offset) % self.size

    def is_late(self, rows: np.ndarray, done: int) -> np.ndarray:
        return self._start(rows["timestamp"]) + self.size <= done

    def step(self, fresh, done, kept, memory):
        parts = np.empty(len(fresh), _WINDOW)
        parts["start"], parts["n"] = self._start(fresh["timestamp"]), 1
        parts["low"] = parts["high"] = fresh["reading"]
        parts = np.concatenate([np.frombuffer(kept, _WINDOW), parts])
        parts = parts[np.argsort(parts["start"], kind="stable")]
        first = np.flatnonzero(np.concatenate([[True], parts["start"][1:] != parts["start"][:-1]])) if len(parts) else []
        windows = parts[first]
        if len(parts):
            windows["n"] = np.add.reduceat(parts["n"], first)
            windows["low"], windows["high"] = np.minimum.reduceat(parts["low"], first), np.maximum.reduceat(parts["high"], first)
        ended = windows["start"] + self.size <= done
        out, rest = windows[ended], windows[~ended]
        results = np.empty(len(out), self.result)
        results["window_start"], results["window_end"], results["n"] = out["start"], out["start"] + self.size, out["n"]
        results["min_reading"], results["max_reading"] = out["low"], out["high"]
        return results, int(rest["start"][0]) + self.size if len(rest) else None, rest.tobytes(), ()
