import os

import pytest
from tokenizers import Tokenizer

from newsloom.models.tokens import tokenizer_path
from tests.helpers import stored
from tests.llm.corpora import EDGE_CASE_ROWS, make_edge_case_documents


@pytest.fixture(scope="session")
def vocabularies():
    """Return a loader for reference encoders that compute expected token IDs directly with `tokenizers`."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder of the vocabulary files")

    def load_encoder(filename):
        tokenizer = Tokenizer.from_file(str(tokenizer_path(filename)))
        tokenizer.encode_special_tokens = True
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

    return load_encoder


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    return {row["doc_id"]: row["text"] for row in stored(sample_dir, "documents")}


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_edge_case_documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_edge_case_documents(spark, [])
