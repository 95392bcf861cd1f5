from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import collect_sorted_tuples
from tillcast.sources.scratch import IntermediateTables, materialise


def is_on_disk(df):
    return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())


def test_replace_deletes_only_previous_tables_of_same_instance(spark):
    tables = IntermediateTables(spark)
    checkpoint = materialise(spark.range(1))
    unrelated = IntermediateTables(spark).store(spark.range(1))
    previous = tables.store(spark.range(5))
    latest = tables.replace(previous.selectExpr("sum(id) AS total"))
    assert not is_on_disk(previous)
    assert [collect_sorted_tuples(df) for df in (latest, unrelated, checkpoint)] == [
        [(10,)],
        [(0,)],
        [(0,)],
    ]
