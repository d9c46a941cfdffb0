"""Small helpers between Python rows and Arrow batches."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa


def record_batch(rows: Sequence[tuple], schema: dict[str, pa.DataType]) -> pa.RecordBatch:
    """Rows as an Arrow batch; no rows give an empty one."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.values())], list(schema))
