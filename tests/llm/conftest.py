import os

import pytest
from tokenizers import Tokenizer

from riskward.llm.pii_examples import generate_seed_examples
from riskward.llm.secret_examples import generate_seed_findings
from riskward.llm.secret_scan import SecretForest
from riskward.llm.tagger import ShapeTagger
from riskward.llm.tokens import DEFAULT_TOKENIZER, Tokenization
from tests.support import read_input


@pytest.fixture(scope="session")
def tokenization(spark):
    return Tokenization.load(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that computes a document's expected token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="session")
def forest(spark):
    return SecretForest.fit(generate_seed_findings(spark))


@pytest.fixture(scope="session")
def tagger(spark):
    return ShapeTagger.fit(generate_seed_examples(spark))


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in read_input(sample_dir, "documents").to_pylist()
    }
