import pyarrow.parquet as pq
import pytest

from stepfree.llm.tokenizing import load_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values(), strict=True))
