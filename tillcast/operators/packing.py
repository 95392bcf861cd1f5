"""Two-stage aggregation of each key's rows into a single array.

Collecting individual rows would make Spark sort and shuffle every one of them. Instead, a hash aggregation first
packs twelve positions at a time into a block, before the shuffle. This also collapses any number of rows at the
same position, and leaves a twelfth as many rows to collect.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillcast.frames import with_sql_columns, columns_except, aggregate_by
from tillcast.functions.arrays import pad_missing_keys

# When positions are months, a block is one year.
BLOCK_SIZE = 12


def pack_blocks(
    df: DataFrame,
    keys: Sequence[str],
    position_expr: str,
    columns: Sequence[str],
    aggregate: Callable[[str], str],
) -> DataFrame:
    """Return one row per key and ``block``, with each column an array of its ``aggregate`` at each position."""
    with_slots = with_sql_columns(
        df,
        block=f"int({position_expr} div {BLOCK_SIZE})",
        slot=f"{position_expr} % {BLOCK_SIZE}",
    )

    def aggregate_slots(column: str) -> str:
        return f"array({', '.join(aggregate(f'IF(slot = {slot}, {column}, NULL)') for slot in range(BLOCK_SIZE))})"

    return aggregate_by(
        with_slots,
        [*keys, "block"],
        **{column: aggregate_slots(column) for column in columns},
    )


def block_sum(column: str) -> str:
    """Return a SQL aggregate expression that sums block arrays element-wise."""
    return f"array({', '.join(f'sum({column}[{slot}])' for slot in range(BLOCK_SIZE))})"


def concat_blocks(
    blocks: DataFrame, columns: Sequence[str], length: int, fill_value: str
) -> DataFrame:
    """Concatenate each key's blocks into arrays of ``length`` elements, padding missing blocks with ``fill_value``."""
    keys = columns_except(blocks, "block", *columns)
    dtypes = dict(blocks.dtypes)
    fields = {name: dtypes[name] for name in ("block", *columns)}
    collected = aggregate_by(
        blocks, keys, present=f"collect_list(struct({', '.join(fields)}))"
    )
    block_ids = f"sequence(0, {max(length - 1, 0) // BLOCK_SIZE})"
    fill_block = f"array_repeat({fill_value}, {BLOCK_SIZE})"
    dense = with_sql_columns(
        collected,
        dense=f"sort_array({pad_missing_keys('present', block_ids, fields, [fill_block] * len(columns))})",
    )
    return dense.selectExpr(
        *keys,
        *(f"slice(flatten(dense.{name}), 1, {length}) AS {name}" for name in columns),
    )
