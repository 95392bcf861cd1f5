"""Arrow UDF wrappers and NumPy conversions, for recursive computations that are too slow as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

# Large enough to amortise NumPy's per-call overhead, small enough to fit in the CPU cache.
SERIES_PER_CHUNK = 512
# Approximate size of the chunks in which row_udf converts, computes and returns rows.
BYTES_PER_CHUNK = 1 << 20


def series_udf(
    compute: Callable[..., Mapping],
    result_ddl: str,
    min_length: int = 1,
    width: int = 1,
) -> Callable:
    """Wrap ``compute(matrix, *params)`` as an Arrow UDF over a ``values`` column and optional parameter columns.

    ``compute`` receives a matrix with one series per row, all with the same length and parameters, and at most
    ``width`` times :data:`SERIES_PER_CHUNK` rows. It returns one entry per row for each field of ``result_ddl``.
    The UDF returns a struct, which is null if a parameter is null or the series is too short or has non-finite
    values. Duplicate series within a batch are computed once.
    """
    schema = StructType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(schema)

    def compute_batch(*columns: pa.Array) -> tuple[pa.Array, pa.Array]:
        values, *param_columns = columns
        group_keys, group_indices = group_row_indices(
            pa.table(
                [values.value_lengths(), *param_columns],
                list(map(str, range(len(columns)))),
            )
        )
        results = [pa.array([], arrow_type)]
        result_indices = np.full(len(values), -1)
        offset = 0
        for group_key, row_indices in zip(group_keys.to_pylist(), group_indices):
            length, *params = group_key.values()
            if None in group_key.values() or length < min_length:
                continue
            matrix = to_numpy(values.take(row_indices).flatten()).reshape(
                len(row_indices), length
            )
            finite_rows, id_by_series = (
                np.flatnonzero(np.isfinite(matrix).all(axis=1)),
                {},
            )
            series_ids = np.array(
                [
                    id_by_series.setdefault(matrix[row].tobytes(), len(id_by_series))
                    for row in finite_rows
                ],
                int,
            )
            distinct_rows = finite_rows[np.unique(series_ids, return_index=True)[1]]
            for start in range(0, len(distinct_rows), width * SERIES_PER_CHUNK):
                chunk_rows = distinct_rows[start : start + width * SERIES_PER_CHUNK]
                with np.errstate(all="ignore"):
                    results.append(
                        to_arrow(compute(matrix[chunk_rows], *params), arrow_type)
                    )
            result_indices[row_indices[finite_rows]] = offset + series_ids
            offset += len(distinct_rows)
        return pa.concat_arrays(results), pa.array(
            result_indices, mask=result_indices < 0
        )

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            results, result_indices = compute_batch(
                *(batch if isinstance(batch, tuple) else (batch,))
            )
            for start in range(0, len(result_indices), SERIES_PER_CHUNK):
                yield results.take(result_indices.slice(start, SERIES_PER_CHUNK))
            # Python workers are reused across tasks, and Arrow's allocator would otherwise retain its peak memory.
            del batch, results
            pa.default_memory_pool().release_unused()

    # The UDF is deterministic. Marking it nondeterministic only stops the optimizer from evaluating it twice.
    return F.arrow_udf(process_batches, schema).asNondeterministic()


def row_udf(compute: Callable, result_ddl: str) -> Callable:
    """Wrap ``compute`` as an Arrow UDF that calls it once per row.

    An array of structs is passed as a dictionary of NumPy arrays, one per field. NaN in a result becomes null.
    """
    schema = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            n_rows = len(columns[0])
            n_bytes = sum(column.nbytes for column in columns)
            rows_per_chunk = max(n_rows * BYTES_PER_CHUNK // max(n_bytes, 1), 1)
            for start in range(0, n_rows, rows_per_chunk):
                chunk_columns = (
                    _to_row_values(column.slice(start, rows_per_chunk))
                    for column in columns
                )
                yield pa.array(
                    list(map(compute, *chunk_columns)), arrow_type, from_pandas=True
                )
            # Python workers are reused across tasks, and Arrow's allocator would otherwise retain its peak memory.
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, schema).asNondeterministic()


def _to_row_values(column: pa.Array) -> list:
    if not pa.types.is_list(column.type) or not pa.types.is_struct(
        column.type.value_type
    ):
        return column.to_pylist()
    fields = struct_to_arrays(column.flatten())
    bounds = pairwise([0, *to_numpy(column.value_lengths()).cumsum()])
    return [
        {name: values[start:end] for name, values in fields.items()}
        for start, end in bounds
    ]


def struct_to_arrays(records: pa.StructArray) -> dict[str, np.ndarray]:
    """Convert a struct array to one NumPy array per field. A field of equal-length lists becomes a matrix."""
    fields = {}
    for name, values in zip(records.type.names, records.flatten()):
        if pa.types.is_list(values.type):
            fields[name] = to_numpy(values.flatten()).reshape(
                len(values), -1 if len(values) else 0
            )
        else:
            fields[name] = to_numpy(values)
    return fields


def stream_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    compute: Callable[[Iterator[pa.StructScalar]], Iterator[list]],
    schema: StructType,
    n_groups: int = 0,
) -> DataFrame:
    """Stream each group's rows to ``compute`` in sorted order, without loading a whole group into memory.

    ``compute`` yields result batches, each a list with one array per column of ``schema``. If ``n_groups`` is set,
    ``keys`` must be a single zero-based group id, and each group gets its own partition regardless of its size.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_struct_array())
        for _, group in groupby(
            records, lambda record: [record[key].as_py() for key in keys]
        ):
            yield from (
                pa.record_batch(columns, schema=arrow_schema)
                for columns in compute(group)
            )

    partitioned = (
        df.repartitionById(n_groups, *keys) if n_groups else df.repartition(*keys)
    )
    return partitioned.sortWithinPartitions(*keys, *order_by).mapInArrow(
        process_partition, schema
    )


def group_row_indices(keys: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
    """Return the distinct rows of ``keys`` and the row indices at which each occurs."""
    indexed = keys.append_column("place", pa.array(np.arange(len(keys))))
    groups = indexed.group_by(keys.column_names, use_threads=False).aggregate(
        [("place", "list")]
    )
    row_indices = groups["place_list"].combine_chunks()
    return groups.select(keys.column_names), np.split(
        to_numpy(row_indices.flatten()), to_numpy(row_indices.offsets)[1:-1]
    )


def to_numpy(array: pa.Array) -> np.ndarray:
    """Convert a flat Arrow array to NumPy, with nulls as NaN."""
    return array.to_numpy(zero_copy_only=False)


def to_arrow(data, data_type: pa.DataType) -> pa.Array:
    """Convert a mapping to a struct array, a matrix to a list array, and anything else element by element.

    NaN becomes null, as do infinite values in NumPy arrays.
    """
    if isinstance(data, Mapping):
        children = [to_arrow(data[field.name], field.type) for field in data_type]
        return pa.StructArray.from_arrays(children, fields=list(data_type))
    if not isinstance(data, np.ndarray):
        return pa.array(data, data_type, from_pandas=True)
    if data.ndim == 1:
        return pa.array(data, data_type, mask=~np.isfinite(data))
    offsets = pa.array(np.arange(len(data) + 1) * data.shape[1], pa.int32())
    return pa.ListArray.from_arrays(
        offsets, to_arrow(data.ravel(), data_type.value_type), data_type
    )
