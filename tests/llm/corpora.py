"""Small test corpora. All text is synthetic, and the malformed text is intentional."""

import random
import re
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import settings

from tabreg.runtime import local_frame

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=150
)

_SYLLABLES = "ba de ki lo mu na pe ri so tu vé wü".split()
_LONG, _TEXT = pa.int64(), pa.string()
_SCHEMAS = {
    "documents": {"doc_id": _LONG, "text": _TEXT, "source": _TEXT, "n_chars": _LONG},
    "labels": {"doc_id": _LONG, "quality": _LONG},
    "pages": {"page_id": _LONG, "url": _TEXT, "html": _TEXT},
}


def random_sentence(rng, n_words):
    """Generate a sentence of synthetic words, where short words repeat often."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(words).capitalize() + "."


def prose(seed, n_lines=4):
    """Generate well-formed text with one sentence per line."""
    rng = random.Random(seed)
    return "\n".join(random_sentence(rng, rng.randint(12, 40)) for _ in range(n_lines))


def edge_case_rows():
    """Return (id, text) pairs with nulls, ties, duplicates, unusual characters and very long text."""
    texts = [
        *(None, "", " ", "\n\t \r\n", "one", "Two words", "\0", "\u00a0\u2003\x85\x1c"),
        "It's we'll  they'RE 'd ''s  \n\n x \t\u3000y 12,5% ٣٤ 漢字かな 🙂🙂 e\u0301 İK\u212a  ",
        "before <|endoftext|> after<|endoftext|><|endoftext|> <|endoftext",
        "tab\tsplit\vwords\fhere\r\nsame line\nsame line\n\n  \nsame  line\n",
        "CC-BY-NC, cc by nc; UNDER the MIT\nlicense é apache license version 2é # <a|b> $%&*",
        "la " * 300,
        "a" * 5000 + " " * 3000 + "ab" * 2000,
        prose(1),
        prose(1),
        prose(1).replace(" ", "  "),
        prose(1).upper(),
        prose(2, n_lines=900),
    ]
    rows = list(enumerate(texts, start=-3))
    id_edge_cases = [(2**62, prose(3)), (None, prose(4)), (None, None), (1, "other")]
    return [*rows, rows[4], rows[14], *id_edge_cases]


def make_documents(spark, rows):
    """Build a DataFrame of at most three partitions from (id, text) pairs."""
    return local_frame(spark, rows, "doc_id bigint, text string").coalesce(3)


def write_tables(data_dir, **tables):
    """Write tuples as Parquet tables. Omitted tables are empty; omitted trailing columns are null."""
    for name, schema in _SCHEMAS.items():
        records = [dict(zip(schema, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_document_rows(data_dir):
    """Return the (id, text) pairs of the documents in `data_dir`."""
    table = pq.read_table(Path(data_dir) / "documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def split_words(text, lower=False):
    """Split text on ASCII whitespace, lowercasing only A to Z if `lower` is set."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def pack_ids(ids):
    """Pack ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_rows_equal(df, expected):
    """Assert that the DataFrame has exactly the expected rows, counting duplicates, in any order."""
    assert Counter(map(tuple, df.collect())) == Counter(map(tuple, expected))
