"""Event-time streams ask the state store once for a group of sensors, however many have news."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tidewatch.streaming.processors import (
    POINT,
    ROW,
    VERDICT,
    FluctuationProcessor,
    IdleCountProcessor,
    RisingProcessor,
    WindowProcessor,
)


class Store:
    """State and timers in memory that count calls."""

    def __init__(self):
        self.value, self.calls, self.watermark = None, 0, 0

    def getValueState(self, *_):
        return self

    def getCurrentWatermarkInMs(self):
        return self.watermark

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value):
        self.calls += 1
        self.value = value

    def registerTimer(self, _):
        self.calls += 1

    def deleteTimer(self, _):
        self.calls += 1


def packed(readings: dict[str, list[tuple]]) -> pd.DataFrame:
    return pd.DataFrame({"id": list(readings), "packed": [np.array(rows, ROW).tobytes() for rows in readings.values()]})


def given(results, record: np.dtype) -> dict[str, list[tuple]]:
    return {r.id: np.frombuffer(r.packed, record).tolist() for out in results for r in out.itertuples() if r.outcome == "accepted"}


@pytest.mark.parametrize(
    ("processor", "want"),
    [
        (WindowProcessor(), [(1000, 11000, 2, 1.0, 2.0)]),
        (IdleCountProcessor(), [(2, 63000)]),
        (RisingProcessor(), [(4000,)]),
    ],
)
def test_a_group_shares_reads_writes_and_timers(processor, want):
    store = Store()
    processor.init(store)
    sensors = [str(n) for n in range(300)]
    first, second = ({s: [(n, 2000 + 1000 * n, 1.0 + n)] for s in sensors} for n in (0, 1))
    assert given(processor.handleInputRows((0,), iter([packed(first), packed(second)]), store), processor.result) == {}
    assert store.calls == 3  # a read, a write and a timer
    store.watermark = 100_000
    assert given(processor.handleExpiredTimer((0,), store, None), processor.result) == {s: want for s in sensors}
    assert store.calls == 5
    assert given(processor.handleExpiredTimer((0,), store, None), processor.result) == {}


class Pages:
    """A map state in memory that counts calls."""

    def __init__(self):
        self.values, self.calls = {}, 0

    def getMapState(self, *_):
        return self

    def getValue(self, key):
        self.calls += 1
        return self.values.get(key)

    def updateValue(self, key, value):
        self.calls += 1
        self.values[key] = value


def test_fluctuations_read_and_write_pages_of_sensors():
    store, processor = Pages(), FluctuationProcessor(skip_first=True, pages=4)
    processor.init(store)
    sensors = [str(n) for n in range(300)]

    def alerts(*points):
        rows = pd.DataFrame({"id": sensors, "packed": [np.array(list(points), POINT).tobytes()] * len(sensors)})
        outs = list(processor.handleInputRows((0,), iter([rows]), None))
        return {r.id: [v[:3] for v in np.frombuffer(r.packed, VERDICT).tolist()] for out in outs for r in out.itertuples()}

    assert alerts((1, 5.0), (2, 20.0)) == {s: [(2, 20.0, 15.0)] for s in sensors}
    assert store.calls == 8  # each of four pages is read and written once
    assert alerts((2, 20.0)) == {}
    assert store.calls == 12  # copies change nothing
    assert alerts((3, 40.0)) == {s: [(3, 40.0, 20.0)] for s in sensors}
