from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def definition() -> str:
    """A public tokenizer's JSON from the folder that TOKENIZER_DIR names."""
    from marketlake.llm.bpe import read_definition

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_definition(os.path.join(folder, "word_bpe_49k.json"))
