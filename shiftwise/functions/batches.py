"""Arrow batches of rows sorted by a key, regrouped so that no key is split."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def whole_keys(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows, each holding all rows of its keys."""
    held: list[pa.RecordBatch] = []
    size = 0
    for b in batches:
        if not b.num_rows:
            continue
        held.append(b)
        size += b.num_rows
        if size < rows:
            continue
        t = pa.Table.from_batches(held)
        last = pc.fill_null(pc.equal(t[key], t[key][-1]), not t[key][-1].is_valid)
        cut = pc.index(last, True).as_py()
        if cut:
            yield t.slice(0, cut)
        held = t.slice(cut).to_batches()
        size = t.num_rows - cut
    if held:
        yield pa.Table.from_batches(held)
