r"""Split texts into pre-tokens for byte-level BPE. Merges never cross pre-token boundaries.

Pre-tokens are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a given byte depends only on nearby bytes, so the search for start
positions is vectorized over a whole chunk of texts.
"""

import re
import sys
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tabreg.llm.spans import RaggedArray, flatten, translate, unflatten

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Suffixes that form a single pre-token with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def character_kinds() -> bytes:
    """Return each code point's character class, using the tokenizer libraries' Unicode version."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    characters = code_points.tobytes().decode("utf-32-le")
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, complement in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        classes[
            _code_points(Replace(Regex(complement), "").normalize_str(characters))
        ] = char_class
    return classes.tobytes()


@dataclass(frozen=True, repr=False)
class PreTokenizer:
    """Splits valid UTF-8. Each special token is one pre-token and terminates the preceding text."""

    kinds: bytes
    specials: tuple[bytes, ...] = ()

    def split(self, texts: pa.Array) -> RaggedArray:
        """Split each text into pre-tokens that concatenate back to the original text."""
        data, offsets = flatten(texts)
        special_spans = self._find_specials(data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[[offset for span in special_spans for offset in span]] = True

        is_start = _mark_run_starts(data, self._byte_kinds(data), is_boundary)
        _join_contractions(data, is_boundary, is_start)
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        token_offsets = np.flatnonzero(is_start)
        return RaggedArray(
            unflatten(data, token_offsets), np.searchsorted(token_offsets, offsets)
        )

    def _find_specials(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self.specials:
            return []
        longest_first = sorted(self.specials, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        raw = data.tobytes()
        text_spans = pairwise(offsets.tolist())
        return [
            match.span()
            for span in text_spans
            for match in pattern.finditer(raw, *span)
        ]

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Map each byte to the class of the character it belongs to."""
        classes = translate(data, self.kinds[:256])
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = _code_points(data[non_ascii].tobytes().decode())
        widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        classes[non_ascii] = np.repeat(
            np.frombuffer(self.kinds, np.uint8)[code_points], widths
        )
        return classes


def _mark_run_starts(
    data: np.ndarray, classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Mark the start of each run of characters of the same class.

    The last whitespace character before another run is split off, and joins that run if it is an
    ASCII space.
    """
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]
    is_space = classes == _SPACE
    last_space = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
    is_start[last_space + 1] = data[last_space] != ord(" ")
    while (is_continuation := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation
    is_start[last_space] = True
    return is_start


def _join_contractions(
    data: np.ndarray, is_boundary: np.ndarray, is_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
