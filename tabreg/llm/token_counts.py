"""Count the tokens in each document without materializing its token ids."""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabreg.llm.bpe import ID_BYTES, merge_pre_tokens, tokenizer_input
from tabreg.llm.pretokens import PreTokenizer
from tabreg.llm.spans import distinct
from tabreg.llm.staging import stage
from tabreg.llm.term_sums import MAX_FREQUENT_BYTES, Terms, count_terms, sum_weights
from tabreg.llm.texts import document_key, join_document_results, make_text_udf
from tabreg.llm.vocabulary import Vocabulary


def pre_token_table(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Return each distinct pre-token (`term`), its corpus `count` and its token count (`pieces`)."""

    def count_subwords(pre_tokens: pa.Array) -> pa.Array:
        return pc.divide(
            pc.binary_length(merge_pre_tokens(pre_tokens, vocabulary)), ID_BYTES
        )

    extract_terms = partial(_pre_tokens, pre_tokenizer=vocabulary.pre_tokenizer)
    counts = count_terms(docs, tokenizer_input(text_col), extract_terms)
    return counts.withColumn(
        "pieces", make_text_udf(count_subwords, "bigint")(col("term"))
    )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent_bytes: int = MAX_FREQUENT_BYTES,
) -> DataFrame:
    """Append `n_tokens`, the number of token ids that encoding the full text would produce.

    Each distinct pre-token in the corpus is BPE-encoded once. Its token count is then weighted by
    its frequency in each document and summed. Null and empty texts have 0 tokens. Every row gets
    its own count, including duplicate rows and rows with a null or non-unique id.
    """
    term_weights = stage(pre_token_table(docs, vocabulary, text_col))
    key = document_key(id_col, text_col)
    texts = docs.select(key.alias("doc"), tokenizer_input(text_col).alias("text"))
    extract_terms = partial(_pre_tokens, pre_tokenizer=vocabulary.pre_tokenizer)
    joined, result_col = join_document_results(
        docs,
        key,
        sum_weights(texts, extract_terms, term_weights, ["pieces"], frequent_bytes),
    )
    return joined.withColumn("n_tokens", col(result_col)["pieces"].cast("bigint")).drop(
        result_col
    )


def _pre_tokens(texts: pa.Array, pre_tokenizer: PreTokenizer) -> Terms:
    pre_tokens = pre_tokenizer.split(texts)
    return Terms(*distinct(pre_tokens.values), pre_tokens.owners())
