from __future__ import annotations

import os
from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from dnsrollup.llm.jobs import VOCABULARY_FILE, load_encoder
from dnsrollup.llm.tokenizer import WordEncoder


@pytest.fixture(scope="session")
def encoder() -> WordEncoder:
    return load_encoder()


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str | None], list[int]]:
    """Return a function that computes reference token IDs with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
