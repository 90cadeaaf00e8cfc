import base64

import pytest
import tiktoken
from tokenizers import Tokenizer

from tabreg.llm.queries import RANK_FILE, TOKENIZER_FILE
from tabreg.llm.vocabulary import load_vocabulary, tokenizer_path
from tests.llm.corpora import SPLIT_PATTERN, make_documents, edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents(spark, edge_case_rows())


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary(tokenizer_path(TOKENIZER_FILE))


@pytest.fixture(scope="session")
def library_ids():
    """A function that encodes text to token ids with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(str(tokenizer_path(TOKENIZER_FILE)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def tiktoken_encoding():
    """A function that loads a rank file as a `tiktoken` encoding."""

    def load_encoding(name=RANK_FILE):
        lines = map(bytes.split, tokenizer_path(name).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    return load_encoding
