from __future__ import annotations

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from shoppulse.llm.tokenizer import Encoding


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that gets a document's token IDs directly from the tokenizers library."""
    tokenizer = Tokenizer.from_file(Encoding.default().vocabulary)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="session")
def corpus(sample_data) -> str:
    return str(sample_data / "sf0.01")
