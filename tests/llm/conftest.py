import pytest

from tests.support import read_table_rows


@pytest.fixture(scope="session")
def small_corpus(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def corpus(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_texts(small_corpus):
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(small_corpus, "documents")
    }
