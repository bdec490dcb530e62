import pytest
import tiktoken

from millrace.llm.vocabulary import PRE_TOKEN_PATTERN, load_ranks


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return load_ranks()


@pytest.fixture(scope="session")
def tokenizer(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "expected",
        pat_str=PRE_TOKEN_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )
