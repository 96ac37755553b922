import pytest
from tokenizers import Tokenizer

from costloom.llm.tokenizing import TokenizerFile


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_str(TokenizerFile.read().content)


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    """Return a function that encodes a whole text to reference token IDs using `tokenizers`."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
