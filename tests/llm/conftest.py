import os

import pytest
from tokenizers import Tokenizer

from minutetally.llm.tokenizer import DEFAULT_TOKENIZER_FILE, load_encoder


@pytest.fixture(scope="session")
def encoder(spark):
    return load_encoder(spark)


@pytest.fixture(scope="session")
def encode_whole():
    """Return a reference encoder that converts a full text to token IDs in one tokenizer call."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
