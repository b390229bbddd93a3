import pytest
from tokenizers import Tokenizer

from airledger.llm.queries import load_corpus_tokenizer


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_corpus_tokenizer(spark)


@pytest.fixture(scope="session")
def token_ids(tokenizer):
    """Return a function that encodes a full text to reference token IDs using ``tokenizers`` directly."""
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
