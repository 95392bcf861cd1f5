"""Tests for the memory a Python worker retains after returning the results for a batch of series."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tillcast.operators.batches import SERIES_PER_CHUNK, series_udf


def test_series_udf_yields_chunks_and_releases_memory_between_batches(
    spark, monkeypatch
):
    allocated_bytes = []
    n_series = 3 * SERIES_PER_CHUNK + 1

    def tile_columns(matrix):
        allocated_bytes.append(pa.total_allocated_bytes())
        return {"wide": np.tile(matrix, 500)}

    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda func, _: type("Bare", (), {"asNondeterministic": lambda: func}),
    )
    batch = pa.array([[float(i)] for i in range(n_series)])
    chunk_sizes = []
    for chunk in series_udf(tile_columns, "wide array<double>")(iter([batch, batch])):
        assert chunk[0]["wide"][499].as_py() == sum(chunk_sizes) % n_series
        chunk_sizes.append(len(chunk))
    assert sum(chunk_sizes) == 2 * n_series and max(chunk_sizes) == SERIES_PER_CHUNK
    assert (
        allocated_bytes[len(allocated_bytes) // 2] - allocated_bytes[0]
        < n_series * 500 * 8 / 10
    )
