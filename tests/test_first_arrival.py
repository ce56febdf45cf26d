"""Copy removal asks the state store for each block of seen numbers once per micro-batch."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa

from tidewatch.streaming.packing import read_rows, write_rows
from tidewatch.streaming.processors import FirstArrivalProcessor


class Store:
    """A map state in memory that counts calls."""

    def __init__(self):
        self.values, self.calls = {}, 0

    def getMapState(self, *_):
        return self

    def containsKey(self, key):
        self.calls += 1
        return key in self.values

    def getValue(self, key):
        self.calls += 1
        return self.values.get(key)

    def updateValue(self, key, value):
        self.calls += 1
        self.values[key] = value


def passed(store: Store, *chunks: list[int]) -> list[int]:
    processor = FirstArrivalProcessor()
    processor.init(store)
    packed = (pd.DataFrame({"packed": [write_rows(pa.record_batch({"place": pa.array(c, pa.int64())}))]}) for c in chunks)
    return [n for out in processor.handleInputRows((0,), packed, None) for p in out["packed"] for n in read_rows(p)["place"].to_pylist()]


def test_chunks_of_a_batch_share_one_read_and_one_write():
    store = Store()
    chunks = [list(range(start, 600_000, 1280)) for start in (0, 128, 256, 0)]
    assert sorted(passed(store, *chunks)) == sorted(n for c in chunks[:3] for n in c)
    assert store.calls == 2


def test_copies_are_known_in_later_batches():
    store = Store()
    assert passed(store, [5, 7], [6, 5]) == [5, 7, 6]
    assert passed(store, [4, 5, 6, 7, 8]) == [4, 8]
    store.calls = 0
    assert passed(store, [4, 8]) == [] and store.calls == 1
