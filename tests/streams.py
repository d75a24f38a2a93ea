"""Helpers for stream tests: cutting a table into ordered files, one per micro-batch."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def split_table(source_folder: str, name: str, target: str, parts: int, order: list[str],
                start: int = 0, stop: int | None = None, reverse: bool = False) -> None:
    """Write ``parts`` slices of a table, in ``order``, as files of rising modification time.

    ``start``/``stop`` pick a range of the slices, so a test can add the rest
    of the input later, as new files arriving in the same folder. With
    ``reverse`` the newest slice has the oldest file.
    """
    table = pq.read_table(os.path.join(source_folder, f"{name}.parquet"))
    table = table.sort_by([(c, "ascending") for c in order])
    n = table.num_rows
    for i in range(parts)[start:stop]:
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(target, f"{name}-{i:04d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        age = 1_000_000 + (parts - i if reverse else i)
        os.utime(path, (age, age))
