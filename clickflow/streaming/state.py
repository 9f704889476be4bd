"""Custom per-key state over a stream: ``update(key, new_rows, old_state) -> (state, rows)``.

For state that no built-in aggregate expresses.  Spark groups each
micro-batch by key, calls the function once per key that received rows, and
keeps the returned state in the checkpointed state store; keys with no new
rows are neither visited nor emitted.  Built-in aggregates (count, max_by,
...) combine partial results before the shuffle and should be preferred
where they fit: here every row of a key in a batch reaches one Python call.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType

Update = Callable[[tuple, Iterator[pd.DataFrame], tuple | None], tuple[tuple, pd.DataFrame]]


def stream_update_state(stream: DataFrame, keys: list[str], update: Update, state_schema: StructType,
                        output_schema: StructType, mode: str = "update") -> DataFrame:
    """Apply ``update`` to every key that receives rows, carrying its state across batches."""

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        old = state.get if state.exists else None
        new_state, rows = update(key, batches, old)
        state.update(new_state)
        yield rows

    return stream.groupBy(*keys).applyInPandasWithState(
        run, output_schema, state_schema, mode, GroupStateTimeout.NoTimeout
    )


COUNT_STATE = StructType([StructField("count", LongType())])
COUNT_OUTPUT = StructType([StructField("word", StringType()), StructField("count", LongType())])


def add_counts(key: tuple, batches: Iterator[pd.DataFrame], old: tuple | None) -> tuple[tuple, pd.DataFrame]:
    """Running count: the old total plus the rows that arrived for this key."""
    total = (old[0] if old else 0) + sum(len(b) for b in batches)
    return (total,), pd.DataFrame({"word": [key[0]], "count": [total]})
