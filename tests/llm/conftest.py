"""LLM test fixtures. Set the TOKENIZER_DIR environment variable to the directory containing the tokenizer files."""

import os

import pytest
from tokenizers import Tokenizer

from maskline.llm.queries import TOKENIZER_FILE, load_default_vocabulary
from maskline.session import session_settings


@pytest.fixture(scope="session")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="session")
def ids_of():
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so small inputs shuffle as they would at scale."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, spark_conf):
        yield
