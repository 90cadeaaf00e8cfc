"""Detect licenses in text using one token-level NFA per template, without a shuffle.

The automata are acyclic, so all runs in a chunk of texts advance together, one state at a time.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_join, array_sort

from tabreg.llm.license_templates import TEMPLATES, Template
from tabreg.llm.spans import byte_class, split_runs
from tabreg.llm.texts import make_text_udf, text_or_empty, append_struct_fields

# Word bytes after ASCII lowercasing: anything but ASCII controls, spaces and punctuation.
_WORD_BYTE = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_IS_WORD_BYTE = byte_class(_WORD_BYTE)
_MARKUP = re.compile(rb"<\w+:[1-9]\d*>|[\[\]()|<>]|" + _WORD_BYTE + rb"+")

# Special symbols are negative because the templates' literal words are numbered from 0.
_OTHER_WORD = -1
_END_OF_TEXT = -2
_ANY_WORD = -3
_NO_WORD = -4

_MATCH_TYPE = "struct<label string, template string, first_word bigint, words bigint, score double>"


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, text_col: str = "text"
) -> DataFrame:
    """Append `n_words` and `matches`, an array of all template matches in the full text.

    Each match has a `label`, a `template` name, a zero-based `first_word` index, a length in
    `words`, and a `score`: the fraction of its words matched by literals rather than wildcards.
    Required words must match exactly. When matches of one template start or end at the same word,
    the one with the most literal words is reported. Null and empty texts have no words and no
    matches. Each row is scanned independently.
    """
    symbols: dict[bytes, int] = {}
    automata = [_Automaton(template, symbols) for template in templates]
    kernel = partial(
        _scan, automata=automata, alphabet=pa.array(list(symbols), pa.large_binary())
    )
    scan_udf = make_text_udf(kernel, f"n_words bigint, matches array<{_MATCH_TYPE}>")
    return append_struct_fields(docs, scan_udf(text_or_empty(text_col)))


def format_labels(matches: Column) -> Column:
    """Return the distinct labels in `matches` as a sorted, comma-separated string."""
    return array_join(array_sort(array_distinct(matches["label"])), ",")


class _Automaton:
    """A template's NFA, with forward-only `(symbol, target)` edges. The last state is accepting."""

    def __init__(self, template: Template, symbols: dict[bytes, int]) -> None:
        self.template = template
        self.edges: list[list[tuple[int, int]]] = [[]]
        tokens = iter(_MARKUP.findall(template.markup.encode().lower()))
        self._add_choice(tokens, 0, None, symbols)
        self.first_symbols = set(self._first_symbols(0))
        if min(self.first_symbols) < 0:
            raise ValueError(
                f"template {template.name!r} must begin with wording of its own"
            )

    def _add_state(self, sources: Sequence[int], symbol: int) -> int:
        for source in sources:
            self.edges[source].append((symbol, len(self.edges)))
        self.edges.append([])
        return len(self.edges) - 1

    def _add_choice(
        self,
        tokens: Iterator[bytes],
        entry: int,
        closer: bytes | None,
        symbols: dict[bytes, int],
    ) -> int:
        """Compile the alternatives up to the closing bracket and return their shared exit state."""
        ends = [entry] if closer == b"]" else []
        state = entry
        while (token := next(tokens, None)) != closer:
            if token in (None, b")", b"]", b"<", b">"):
                raise ValueError(
                    f"template {self.template.name!r} has a stray or missing bracket"
                )
            if token == b"|":
                ends.append(state)
                state = entry
            elif token in (b"(", b"["):
                state = self._add_choice(
                    tokens, state, b")" if token == b"(" else b"]", symbols
                )
            elif token.startswith(b"<"):
                wildcard_states = [state]
                for _ in range(int(token[:-1].split(b":")[1])):
                    wildcard_states.append(
                        self._add_state(wildcard_states[-1:], _ANY_WORD)
                    )
                state = self._add_state(wildcard_states[1:], _NO_WORD)
            else:
                state = self._add_state(
                    [state], symbols.setdefault(token, len(symbols))
                )
        return self._add_state([*ends, state], _NO_WORD)

    def _first_symbols(self, state: int) -> Iterator[int]:
        if not self.edges[state]:
            yield _NO_WORD
        for symbol, target in self.edges[state]:
            yield from self._first_symbols(target) if symbol == _NO_WORD else [symbol]

    def run(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Run the NFA from each start offset and return `(start, end, n_literals)` match rows."""
        pending = defaultdict(
            list, {0: [np.column_stack([starts, starts, np.zeros_like(starts)])]}
        )
        while pending:
            state = min(pending)
            incoming = pending.pop(state)
            runs = (
                incoming[0]
                if len(incoming) == 1
                else np.unique(np.vstack(incoming), axis=0)
            )
            if not self.edges[state]:
                return _select_best_matches(runs)
            lookahead = symbols[runs[:, 1]]
            for symbol, target in self.edges[state]:
                if symbol == _NO_WORD:
                    next_runs = runs
                elif symbol == _ANY_WORD:
                    next_runs = runs[lookahead != _END_OF_TEXT] + (0, 1, 0)
                else:
                    next_runs = runs[lookahead == symbol] + (0, 1, 1)
                if len(next_runs):
                    pending[target].append(next_runs)
        return np.empty((0, 3), np.int64)


def _select_best_matches(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by start, then by end, preferring more literals, then fewer wildcards."""
    runs = runs[np.lexsort((runs[:, 1] - runs[:, 0], -runs[:, 2]))]
    for endpoint in (0, 1):
        runs = runs[np.sort(np.unique(runs[:, endpoint], return_index=True)[1])]
    return runs


def _scan(
    texts: pa.Array, automata: Sequence[_Automaton], alphabet: pa.Array
) -> pa.Array:
    words = split_runs(pc.ascii_lower(texts), _IS_WORD_BYTE)
    symbols = pc.index_in(words.values, alphabet).fill_null(_OTHER_WORD).to_numpy()
    symbols = np.insert(symbols, words.bounds[1:], _END_OF_TEXT)
    offsets = words.bounds + np.arange(len(words.bounds))
    known_idx = np.flatnonzero(symbols >= 0)
    known_symbols = symbols[known_idx]

    matches = [[] for _ in range(len(texts))]
    for nfa in automata:
        template = nfa.template
        runs = nfa.run(
            symbols, known_idx[np.isin(known_symbols, list(nfa.first_symbols))]
        )
        row_indices = np.searchsorted(offsets, runs[:, 0], "right") - 1
        for row, (start, end, n_literals) in zip(row_indices, runs.tolist()):
            span = start - int(offsets[row]), end - start
            matches[row].append(
                (template.label, template.name, *span, n_literals / (end - start))
            )

    names = ["label", "template", "first_word", "words", "score"]
    match_type = pa.struct(
        zip(names, [pa.string()] * 2 + [pa.int64()] * 2 + [pa.float64()])
    )
    columns = [pa.array(words.counts()), pa.array(matches, pa.list_(match_type))]
    return pa.StructArray.from_arrays(columns, ["n_words", "matches"])
