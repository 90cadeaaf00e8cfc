"""Sum n-gram gains per document without exploding to one row per occurrence.

Unlike words, most n-grams in a large corpus are rare, so a map-side join on the frequent ones
only removes the hot keys. The rest are joined to the gain table by hash bucket: each chunk of
texts sends one packed row to each bucket and receives one row of subtotals.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, monotonically_increasing_id

from tabreg.llm.ngrams import (
    PAYLOAD_SCHEMA,
    Sieve,
    Tokens,
    bucket_order,
    pack,
    releasing,
    scaled,
    term_hashes,
    unpack_payloads,
)
from tabreg.llm.spans import chunk_slices, unflatten
from tabreg.llm.term_sums import Batches, frequent_term_filter
from tabreg.llm.texts import text_chunks

# Use at least one bucket per this many text tokens, and per this many bytes of the gain table.
_BUCKET_TOKENS = 2**21
_BUCKET_BYTES = 16 * 2**20

# Buffer size for packing the gain table and for unpacking a bucket's n-grams.
_BUFFER_BYTES = 8 * 2**20

_SUBTOTAL_DTYPE = np.dtype([("owner", np.int32), ("gain", np.float64)])


def sum_ngram_gains(
    texts: DataFrame,
    gain_df: DataFrame,
    n: int,
    n_tokens: int,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Sum `gain` over the n-grams of length `n` in the `text` of each `doc` in `texts`.

    `gain_df` is materialized and has one row per `term`, with its `count` and `gain`. Missing
    n-grams contribute 0. At most `max_broadcast_bytes` of it are sent to the tasks. `n_tokens` is
    the total token count of `texts`.
    """
    spark = texts.sparkSession
    is_frequent, table_bytes = frequent_term_filter(gain_df, 1, max_broadcast_bytes)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        n_partitions, n_tokens // _BUCKET_TOKENS, table_bytes // _BUCKET_BYTES
    )
    cols = concat("term", lit(b" ")).alias("term"), "gain"
    frequent = _Frequent.of(
        gain_df.filter(is_frequent).select(*cols, "count").toArrow()
    )
    prefilter = Sieve.of(gain_df)

    @releasing
    def pack_gains(batches: Batches) -> Batches:
        for rows in _add_term_hashes(batches):
            buckets, order = _sort_by_bucket(rows["hash"].to_numpy(), n_buckets)
            terms = rows["term"].combine_chunks().take(order)
            gains = rows["gain"].to_numpy()[order]
            yield pa.RecordBatch.from_pylist(list(pack(buckets, gains, terms)))

    @releasing
    def pack_texts(batches: Batches) -> Batches:
        for batch in batches:
            for rows in text_chunks(batch["text"]):
                yield _pack_payloads(batch[rows], n, prefilter, frequent, n_buckets)

    def look_up_bucket(payloads: pa.Table) -> pa.Table:
        return _look_up_gains(payloads, n)

    key_type = texts.schema["doc"].dataType.simpleString()
    chunk_schema = f"chunk bigint, docs array<{key_type}>"
    # Sort so that a retried task produces the same chunks with the same IDs.
    indexed = texts.sortWithinPartitions("doc").withColumn(
        "row", monotonically_increasing_id()
    )
    return (
        indexed.mapInArrow(pack_texts, f"{PAYLOAD_SCHEMA}, {chunk_schema}")
        .unionByName(
            gain_df.select(*cols).mapInArrow(pack_gains, PAYLOAD_SCHEMA),
            allowMissingColumns=True,
        )
        .groupBy("bucket")
        .applyInArrow(look_up_bucket, f"{chunk_schema}, packed binary")
        .groupBy("chunk")
        .applyInArrow(_merge_subtotals, f"doc {key_type}, gain double")
        .dropDuplicates(["doc"])
    )


@dataclass(frozen=True)
class _Frequent:
    """Hash table of frequent n-grams. On collision, the rarer one falls back to its bucket."""

    slots: np.ndarray
    hashes: np.ndarray
    terms: pa.Array
    gains: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Frequent":
        table = table.sort_by([("count", "descending"), ("term", "ascending")])
        parts = (
            term_hashes(batch["term"])
            for batch in table.to_batches(2**14)
            if len(batch)
        )
        hashes = np.concatenate([np.empty(0, np.uint64), *parts])
        slots = np.full(4 * len(table) + 1, -1, np.int32)
        occupied, first_indices = np.unique(
            scaled(hashes, len(slots)), return_index=True
        )
        slots[occupied] = first_indices
        terms = table["term"].combine_chunks().cast(pa.large_binary())
        return cls(slots, hashes, terms, table["gain"].to_numpy())

    def find(
        self, tokens: Tokens, starts: np.ndarray, hashes: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and gains of the given n-grams that are in the hash table."""
        entries = self.slots[scaled(hashes, len(self.slots))]
        matches = np.flatnonzero(entries >= 0)
        matches = matches[self.hashes[entries[matches]] == hashes[matches]]
        ngrams = tokens.spell(starts[matches], n)
        is_equal = pc.equal(ngrams, self.terms.take(entries[matches]))
        matches = matches[is_equal.to_numpy(zero_copy_only=False)]
        return matches, self.gains[entries[matches]]


def _add_term_hashes(batches: Batches) -> Iterator[pa.Table]:
    """Add a `hash` of each term, and buffer batches into tables large enough to pack."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch.append_column("hash", pa.array(term_hashes(batch["term"]))))
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _sort_by_bucket(
    hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted bucket IDs of `hashes` and the indices that sort them."""
    buckets = scaled(hashes, n_buckets)
    order = bucket_order(buckets, np.zeros_like(hashes), n_buckets)
    return buckets[order], order


def _pack_payloads(
    chunk: pa.RecordBatch, n: int, prefilter: Sieve, frequent: _Frequent, n_buckets: int
) -> pa.RecordBatch:
    """Build one row with the chunk's `docs` and map-side subtotals, then rare n-gram payloads."""
    tokens = Tokens(chunk["text"])
    chunk_id = chunk["row"][0].as_py()
    starts = tokens.starts(n)
    hashes = tokens.hashes(starts, n)
    candidates = np.flatnonzero(prefilter.passes(hashes))
    starts = starts[candidates]
    hashes = hashes[candidates]
    doc_indices = tokens.owners[starts].astype(np.int32)
    matches, gains = frequent.find(tokens, starts, hashes, n)
    subtotals = _pack_subtotals(doc_indices[matches], gains)

    rare = np.delete(np.arange(len(starts)), matches)
    buckets, order = _sort_by_bucket(hashes[rare], n_buckets)
    rare = rare[order]
    rows = [{"bucket": ~chunk_id, "n_grams": 0, "n_bytes": 0, "packed": subtotals}]
    rows += pack(buckets, doc_indices[rare], tokens.spell(starts[rare], n))
    docs = pa.ListArray.from_arrays([0, *[len(chunk)] * len(rows)], chunk["doc"])
    batch = pa.RecordBatch.from_pylist(rows)
    return batch.append_column("chunk", pa.repeat(chunk_id, len(rows))).append_column(
        "docs", docs
    )


def _look_up_gains(payloads: pa.Table, n: int) -> pa.Table:
    """Compute subtotals for each chunk's payload. Negative buckets already hold subtotals."""
    answers = payloads.select(["chunk", "docs", "packed"])
    if payloads["bucket"][0].as_py() < 0:
        return answers
    gain_rows = payloads.filter(payloads["chunk"].is_null())
    probe = payloads.filter(payloads["chunk"].is_valid())
    if not len(gain_rows) or not len(probe):
        return answers[:0]

    gains, terms = _unpack_ngrams(gain_rows, np.float64, n)
    gains, subtotals = np.append(gains, 0.0), []
    for rows in chunk_slices(probe["n_bytes"].to_numpy(), _BUFFER_BYTES):
        doc_indices, ngrams = _unpack_ngrams(probe[rows], np.int32, n)
        ngram_gains = gains[pc.index_in(ngrams, terms).fill_null(-1).to_numpy()]
        ends = np.cumsum(probe[rows]["n_grams"].to_numpy())[:-1]
        subtotals += map(
            _pack_subtotals, np.split(doc_indices, ends), np.split(ngram_gains, ends)
        )
    return probe.select(["chunk", "docs"]).append_column(
        "packed", pa.array(subtotals, pa.binary())
    )


def _unpack_ngrams(
    payloads: pa.Table, dtype: type, n: int
) -> tuple[np.ndarray, pa.Array]:
    values, data = unpack_payloads(payloads, dtype)
    ends = np.flatnonzero(data == ord(" "))[n - 1 :: n] + 1
    return values, unflatten(data, np.append(0, ends))


def _pack_subtotals(owners: np.ndarray, gains: np.ndarray) -> bytes:
    sums = np.bincount(owners, gains)
    nonzero_docs = np.flatnonzero(sums)
    subtotals = np.empty(len(nonzero_docs), _SUBTOTAL_DTYPE)
    subtotals["owner"], subtotals["gain"] = nonzero_docs, sums[nonzero_docs]
    return subtotals.tobytes()


def _merge_subtotals(answers: pa.Table) -> pa.Table:
    docs = pc.list_flatten(answers["docs"])
    subtotals = np.frombuffer(b"".join(answers["packed"].to_pylist()), _SUBTOTAL_DTYPE)
    gains = np.bincount(subtotals["owner"], subtotals["gain"], len(docs))
    return pa.table({"doc": docs, "gain": gains.astype(np.float64)})
