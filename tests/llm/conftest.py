import os

import pyarrow.parquet as pq
import pytest
import tiktoken

from cartorio.llm.vocabulary import SPLIT_PATTERN, Ranks, read_ranks


@pytest.fixture(scope="session")
def ranks() -> Ranks:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabularies")
    return read_ranks()


@pytest.fixture(scope="session")
def tokenize(ranks):
    """Return a reference tokenizer that encodes whole texts to token IDs with tiktoken."""
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="session")
def corpus(tables) -> list[dict]:
    """Return the generated documents sorted by ``doc_id``."""
    return pq.read_table(f"{tables}/documents.parquet").sort_by("doc_id").to_pylist()
