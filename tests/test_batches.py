import tracemalloc

import pyarrow as pa

from tests.support import collect_sorted_tuples
from tillcast.operators.batches import row_udf


def test_row_udf_deserializes_large_batch_in_chunks(spark):
    memory_samples = []

    def reverse_and_track_memory(message):
        if not memory_samples:
            # In a fresh worker Arrow imports pandas on first use; exclude that from the batch's memory usage.
            pa.array([0], from_pandas=True)
            tracemalloc.start()
        memory_samples.append(tracemalloc.get_traced_memory()[0])
        if len(memory_samples) == 200:
            tracemalloc.stop()
        return {"held": memory_samples[-1], "answer": message[::-1]}

    messages_df = spark.range(200, numPartitions=1).selectExpr(
        "id", "binary(rpad(id, 100000, '.')) AS message"
    )
    result_df = messages_df.withColumn(
        "result",
        row_udf(reverse_and_track_memory, "held long, answer binary")("message"),
    )
    checks_df = result_df.selectExpr(
        "count_if(reverse(string(result.answer)) = string(message))",
        "max(result.held) < 5e6",
    )
    assert collect_sorted_tuples(checks_df) == [(200, True)]
