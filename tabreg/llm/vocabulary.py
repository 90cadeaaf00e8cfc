"""Byte-level BPE vocabularies, read from tokenizer files into arrays that tasks can search."""

import base64
import json
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from tabreg.llm.pretokens import PreTokenizer, character_kinds
from tabreg.llm.spans import HASH_MULTIPLIER

NO_RANK = np.iinfo(np.int32).max

_FREE_SLOT = np.iinfo(np.int64).min


class PairRanks:
    """An open-addressing hash table from pairs of ids to the rank of their merge."""

    def __init__(self, ranks: Mapping[tuple[int, int], int]) -> None:
        self.bits = (3 * len(ranks) + 1).bit_length()
        self.keys = np.full(2**self.bits, _FREE_SLOT)
        self.ranks = np.full(2**self.bits, NO_RANK, np.int32)
        keys = self._keys(*np.array(list(ranks), np.int32).reshape(-1, 2).T)
        values = np.array(list(ranks.values()), np.int32)
        while len(keys):
            slots, first = np.unique(self._slots(keys), return_index=True)
            self.keys[slots], self.ranks[slots] = keys[first], values[first]
            keys = np.delete(keys, first)
            values = np.delete(values, first)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; `NO_RANK` if it has none, as when an id is negative."""
        return self.ranks[self._slots(self._keys(left, right).ravel())].reshape(
            left.shape
        )

    def rank(self, left: int, right: int) -> int:
        """The rank of a single pair of ids."""
        key = left << 32 | right
        slot = key * int(HASH_MULTIPLIER) % 2**64 >> (64 - self.bits)
        while self.keys.item(slot) not in (key, _FREE_SLOT):
            slot = (slot + 1) % len(self.keys)
        return self.ranks.item(slot)

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot that holds each key, or the free one where it would go."""
        slots = (keys.view(np.uint64) * HASH_MULTIPLIER >> (64 - self.bits)).view(
            np.int64
        )
        held = self.keys[slots]
        probing = np.flatnonzero((held != keys) & (held != _FREE_SLOT))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self.keys)
            held = self.keys[slots[probing]]
            probing = probing[(held != keys[probing]) & (held != _FREE_SLOT)]
        return slots


@dataclass(frozen=True, repr=False)
class Vocabulary:
    """A tokenizer. Its size is that of its file, whatever the corpus."""

    pre_tokenizer: PreTokenizer
    tokens: pa.Array  # the bytes of each id
    byte_ids: np.ndarray  # the id of each single byte
    pair_ranks: PairRanks
    merged_ids: np.ndarray  # the id that the merge of each rank makes
    whole_ids: (
        np.ndarray
    )  # tokens that an equal pre-token becomes, whatever the merges say


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """A tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Read a `.tiktoken` rank file, or the `.json` file of a byte-level BPE of `tokenizers`.

    Each then encodes as its library does by default. A rank file has no special tokens, while the
    added tokens of a JSON file are recognized inside texts. Executors need not see the file.
    """
    path = Path(path)
    if path.suffix == ".tiktoken":
        lines = map(bytes.split, filter(None, path.read_bytes().splitlines()))
        return from_ranks({base64.b64decode(token): int(rank) for token, rank in lines})
    if path.suffix == ".json":
        return _from_merges(json.loads(path.read_bytes()))
    raise ValueError(f"neither a .tiktoken nor a .json file: {path}")


def from_ranks(ranks: Mapping[bytes, int]) -> Vocabulary:
    """The vocabulary in which any two tokens that spell a third merge at the rank of its id."""
    pairs = {
        (ranks[token[:cut]], ranks[token[cut:]]): rank
        for token, rank in ranks.items()
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    }
    return _build_vocabulary(
        ranks, pairs, range(max(ranks.values()) + 1), list(ranks.values())
    )


def _from_merges(config: dict) -> Vocabulary:
    _require_plain_byte_level(config)
    model, byte_of = config["model"], _byte_alphabet()
    names = model["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    added = {token["content"].encode(): token["id"] for token in config["added_tokens"]}
    ids = {
        name.translate(byte_of).encode("latin-1"): token_id
        for name, token_id in names.items()
        if name.encode() not in added
    }
    pairs = {
        (names[left], names[right]): rank for rank, (left, right) in enumerate(merges)
    }
    merged = [names[left + right] for left, right in merges]
    return _build_vocabulary(
        ids | added, pairs, merged, list(added.values()), tuple(added)
    )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    splitter = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), splitter.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or splitter.get("add_prefix_space")
        or not splitter.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _byte_alphabet() -> dict[int, int]:
    """The byte behind each stand-in character of a token's name. Visible bytes need none."""
    invisible = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return dict(enumerate(invisible, start=256))


def _build_vocabulary(
    ids: Mapping[bytes, int],
    pairs: Mapping[tuple[int, int], int],
    merged_ids: Sequence[int],
    whole_ids: Sequence[int],
    specials: tuple[bytes, ...] = (),
) -> Vocabulary:
    tokens = {token_id: token for token, token_id in ids.items()}
    return Vocabulary(
        PreTokenizer(character_kinds(), specials),
        pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary()),
        np.array([ids[bytes([byte])] for byte in range(256)], np.int32),
        PairRanks(pairs),
        np.array(merged_ids, np.int32),
        np.array(whole_ids, np.int32),
    )
