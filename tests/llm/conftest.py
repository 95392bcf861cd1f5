import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import edge_case_texts


@pytest.fixture(scope="session")
def sample(small_dir):
    """Return the documents of the smallest sample dataset as a list of dictionaries."""
    return pq.read_table(f"{small_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def texts(sample):
    """Return the sample texts followed by the edge cases. Each text's list index is its ``doc_id``."""
    return [row["text"] for row in sample] + edge_case_texts()


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, sample, texts):
    """Write ``texts`` as a documents table and return its directory. Edge cases have a null language and source."""
    data_dir = tmp_path_factory.mktemp("corpus")
    null_padding = [None] * (len(texts) - len(sample))
    columns = {
        name: [row[name] for row in sample] + null_padding
        for name in ("lang", "source", "n_chars")
    }
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts, **columns}),
        data_dir / "documents.parquet",
    )
    return str(data_dir)
