import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from invoice_chaser.llm.bpe import Codec
from invoice_chaser.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def codec() -> Codec:
    return Codec.named(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))
