"""Shared tokenizer fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from clickrank.llm import queries
from clickrank.llm.tokens import vocabulary_path


@pytest.fixture(scope="session")
def tokenizer():
    return queries.word_tokenizer()


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that gets a document's token ids in one ``tokenizers`` call."""
    reference = Tokenizer.from_file(vocabulary_path(queries.WORD_VOCABULARY))
    return lambda text: [
        *reference.encode(text or "", add_special_tokens=False).ids,
        queries.END_ID,
    ]
