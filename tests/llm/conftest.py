from __future__ import annotations

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR doesn't name the folder with the vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])
