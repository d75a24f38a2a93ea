"""Running NumPy or Python code over a text column, a bounded block at a time.

Spark partitions the rows; each task sees its texts in blocks of about
``BLOCK_BYTES`` bytes, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20


class TextBlock:
    """UTF-8 bytes of consecutive texts, and where each text starts and ends."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        self.texts = texts
        self.data = (np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None and bounds[-1] > bounds[0]
                     else np.zeros(0, np.uint8))
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def sums(self, per_item: np.ndarray, owner_bounds: np.ndarray) -> np.ndarray:
        """Sum ``per_item`` between consecutive ``owner_bounds``, zero where nothing lies between."""
        out = np.zeros((len(owner_bounds) - 1,) + per_item.shape[1:])
        full = owner_bounds[1:] > owner_bounds[:-1]
        if full.any():
            out[full] = np.add.reduceat(per_item, owner_bounds[:-1][full], axis=0)
        return out


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` holding about ``limit`` bytes each, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 16)
    start = 0
    while start < len(sizes):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield start, end
        start = end


def map_texts(df: DataFrame, text: str, fields: StructType,
              make: Callable[[], Callable[[TextBlock], list]]) -> DataFrame:
    """Add the columns ``fields`` computed from the column ``text``.

    ``make`` runs once per task and returns the function that turns a block
    into one sequence of values per field. Existing columns named like a
    field are replaced; all others are kept. A null text counts as empty.
    """
    kept = [c for c in df.columns if c not in fields.names]
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias("__text__"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            texts = batch.column(len(kept))
            for start, end in blocks(texts):
                part = batch.slice(start, end - start)
                values = compute(TextBlock(part.column(len(kept))))
                columns = [part.column(i) for i in range(len(kept))]
                columns += [v if isinstance(v, pa.Array) else pa.array(v) for v in values]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *fields.names])

    return source.mapInArrow(run, StructType([*source.drop("__text__").schema.fields, *fields.fields]))


#: Byte classes: 0 white space, 1 letters, digits and all bytes beyond ASCII, 2 other characters.
_CLASSES = np.full(256, 2, np.uint8)
_CLASSES[[9, 10, 11, 12, 13, 32, *range(0x1C, 0x20)]] = 0
_CLASSES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_CACHED = (_powers(_BASE, 1 << 18), _powers(pow(_BASE, -1, 2**64), 1 << 18))


class Tokens:
    """Words and punctuation runs of a block, as 64-bit hashes of their lower-cased bytes.

    ``alike`` maps bytes to those they stand for before anything else.
    """

    def __init__(self, block: TextBlock, alike: np.ndarray | None = None):
        global _CACHED
        data, n = block.data if alike is None else alike[block.data], len(block.data)
        while len(_CACHED[0]) < n + 1:
            _CACHED = (_powers(_BASE, 2 * len(_CACHED[0])), _powers(pow(_BASE, -1, 2**64), 2 * len(_CACHED[0])))
        kinds = _CLASSES[data]
        edge = np.ones(n + 1, bool)
        np.not_equal(kinds[1:], kinds[:-1], out=edge[1:n])
        edge[block.bounds] = True
        cuts = np.flatnonzero(edge)
        starts, ends = cuts[:-1], cuts[1:]
        keep = kinds[starts] > 0
        self.starts, self.ends = starts[keep], ends[keep]
        self.kinds = kinds[self.starts]
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[data] * _CACHED[0][:n], out=sums[1:])
        self._sums = sums
        self.hashes = self._hash(self.ends)
        #: Positions of each text's first token, then the number of tokens.
        self.bounds = np.searchsorted(self.starts, block.bounds)

    def _hash(self, ends: np.ndarray) -> np.ndarray:
        hashes = (self._sums[ends] - self._sums[self.starts]) * _CACHED[1][self.starts]
        return hashes ^ hashes >> np.uint64(29)

    def beginnings(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of longer tokens; 0 for the others."""
        return np.where(self.ends - self.starts > size, self._hash(np.minimum(self.starts + size, self.ends)), 0)
