"""Bounds on what Python workers hold at once."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = 16 << 20
SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers in batches of 16 MB at most, or of one row that is larger."""
    if int(spark.conf.get(SETTING).rstrip("b")) > BATCH_BYTES:
        spark.conf.set(SETTING, str(BATCH_BYTES))


def spans_of_bytes(texts: pa.Array, size: int = 2 << 20) -> Iterator[tuple[int, int]]:
    """Cut a column of texts into stretches of rows with about `size` bytes each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    last = np.append(np.flatnonzero(np.diff(ends // size)), len(texts) - 1) + 1
    return zip([0, *last[:-1].tolist()], last.tolist()) if len(texts) else iter(())


def pieces(data: bytes, gap: re.Pattern[bytes], size: int = 4 << 20) -> Iterator[bytes]:
    """Cut long data into pieces of about `size` bytes that end where `gap` matches; one piece if empty."""
    start, found = 0, True
    while found:
        found = gap.search(data, start + size)
        stop = found.start() if found else len(data)
        yield data[start:stop]
        start = stop
