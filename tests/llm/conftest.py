import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    """Folder of public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]
