"""Arbitrary stateful processing for logic that built-in aggregations cannot express.

Per-key state is kept in the state store, so each batch reads only the keys it contains.
"""

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

# Called per key: (current state or None, chunk of new rows) -> (updated state, output rows).
StateUpdateFn = Callable[[tuple | None, pd.DataFrame], tuple[tuple, list[tuple]]]


def fold_by_key(
    rows: DataFrame,
    key: str,
    step: StateUpdateFn,
    state_schema: str,
    output_schema: str,
) -> DataFrame:
    """Apply the state update function ``step`` to each key's streaming rows in bounded chunks. State never expires."""
    output_cols = StructType.fromDDL(output_schema).names

    def update_state(
        _: tuple, chunks: Iterable[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state, output_rows = group_state.getOption, []
        for chunk in chunks:
            state, chunk_output = step(state, chunk)
            output_rows += chunk_output
        group_state.update(state)
        if output_rows:
            yield pd.DataFrame(output_rows, columns=output_cols, dtype=object)

    return rows.groupBy(key).applyInPandasWithState(
        update_state, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )
