import pytest
from tokenizers import Tokenizer

from hazeloom.llm.queries import TOKENIZER
from hazeloom.llm.tokens import tokenizer_file


@pytest.fixture(scope="session")
def tokenizer_path():
    return tokenizer_file(TOKENIZER)


@pytest.fixture(scope="session")
def encode(tokenizer_path):
    """Return a function that encodes a full text to token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
