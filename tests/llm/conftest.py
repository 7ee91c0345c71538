from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from closebook.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def sample_folder(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_folder: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def plain_ids(vocabulary: Vocabulary) -> Callable[[str], list[int]]:
    """Return a reference encoder that tokenizes a whole text directly with ``tokenizers`` and appends the EOS id."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
