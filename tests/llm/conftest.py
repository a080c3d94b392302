import pytest
from tokenizers import Tokenizer

from meterbook.llm.queries import WORD_TOKENIZER
from meterbook.llm.vocabulary import tokenizer_path

pytest.register_assert_rewrite("tests.llm.corpus")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def word_tokenizer_path() -> str:
    return tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(word_tokenizer_path):
    """Return a function that computes reference token ids for a full text with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(word_tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
