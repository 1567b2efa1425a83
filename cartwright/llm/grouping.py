"""Reading sorted partitions group by group inside a ``mapInArrow`` function."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of consecutive rows with equal, non-null ``key``; only one group is held at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(batch.schema.get_field_index(key))
        cuts = np.flatnonzero(pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)) + 1
        if waiting and waiting[-1].column(key)[0] != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        for a, b in pairwise([0, *cuts.tolist(), batch.num_rows]):
            waiting.append(batch.slice(a, b - a))
            if b < batch.num_rows:
                yield pa.Table.from_batches(waiting)
                waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)
