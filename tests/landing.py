"""Replay helpers: land a table as a sequence of files in arrival order."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def land(
    table_file: str,
    folder: str,
    parts: int,
    order: list[str],
    start: int = 0,
    first: int = 0,
    count: int | None = None,
    landing: list[int] | None = None,
) -> int:
    """Write rows of ``table_file``, sorted by ``order``, as ``parts`` files into ``folder``.

    Files get increasing modification times so a file stream source takes them in order.
    ``landing`` names the part that lands at each place, for files that come out of order.
    ``first`` and ``count`` select which places to fill now (to add the rest later).
    Returns the number of rows written.
    """
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(table_file).sort_by([(c, "ascending") for c in order])
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    written = 0
    for i in range(first, parts if count is None else min(parts, first + count)):
        part = landing[i] if landing else i
        chunk = table.slice(bounds[part], bounds[part + 1] - bounds[part])
        path = f"{folder}/part-{start + i:05d}.parquet"
        pq.write_table(chunk, path)
        os.utime(path, (1_000_000 + start + i, 1_000_000 + start + i))
        written += chunk.num_rows
    return written
