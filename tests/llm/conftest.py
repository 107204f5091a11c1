import os

import pytest
import tiktoken

from tarmac.llm.vocabulary import read_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the vocabulary files")
    return read_vocabulary()


@pytest.fixture(scope="session")
def tiktoken_encoding(vocabulary):
    ranks, pattern = vocabulary
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def sample_folder(data_dir) -> str:
    return str(data_dir / "sf0.01")
