"""Vocabulary and merge rules of a trained byte-level BPE tokenizer."""

from __future__ import annotations

import base64
import json
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brackish.llm.ragged import RaggedArray

NO_MERGE = np.iinfo(np.int32).max
# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
ID_BYTES = 4


class Vocabulary:
    """Lookup tables for tokens by id and merge ranks by token pair.

    It is about the size of the tokenizer file, which only needs to be available on the driver.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes, int]],
        special_tokens: Mapping[bytes, int] | None = None,
    ):
        self.special = dict(special_tokens or {})
        id_to_token = {
            token_id: token for token, token_id in (*ids.items(), *self.special.items())
        }
        tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        self.tokens = RaggedArray.of_bytes(pa.array(tokens))
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], ID_TYPE)

        table = np.array(
            [(ids[a] << 32 | ids[b], rank, ids[a + b]) for a, b, rank in merges], int
        )
        pairs, ranks, merged_ids = table.reshape(-1, 3).T
        # Append a sentinel larger than any pair so `searchsorted` always returns a valid index.
        self._pairs = np.append(np.sort(pairs), np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[pairs.argsort()], NO_MERGE).astype(np.int32)
        self.merged_by_rank = np.zeros(ranks.max(initial=0) + 1, ID_TYPE)
        self.merged_by_rank[ranks] = merged_ids

    @classmethod
    def from_ranks(cls, path: str | Path) -> Vocabulary:
        """Load a .tiktoken file, where two tokens merge if their concatenation is also a token."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        merges = [
            (token[:split], token[split:], rank)
            for token, rank in ids.items()
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        ]
        return cls(ids, merges)

    @classmethod
    def from_json(cls, path: str | Path) -> Vocabulary:
        """Load a tokenizer .json file. Its added tokens are matched in texts as special tokens."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        is_plain = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
            "add_prefix_space"
        )
        if (
            spec["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not is_plain
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        byte_decoder = _unicode_to_byte_map()
        token_bytes = {
            token: token.translate(byte_decoder).encode("latin-1")
            for token in model["vocab"]
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {
                token_bytes[token]: token_id
                for token, token_id in model["vocab"].items()
            },
            [
                (token_bytes[a], token_bytes[b], rank)
                for rank, (a, b) in enumerate(pairs)
            ],
            {added["content"].encode(): added["id"] for added in spec["added_tokens"]},
        )

    def unmerged(self, words: pa.Array) -> RaggedArray:
        """Encode each word as one token id per byte, or as a single id if it is a special token."""
        data, offsets = RaggedArray.of_bytes(words)
        symbols = self._byte_ids[data]
        keep_mask = np.ones(len(data), bool)
        for token, token_id in self.special.items():
            if (word_index := pc.index(words, token).as_py()) >= 0:
                symbols[offsets[word_index]] = token_id
                keep_mask[offsets[word_index] + 1 : offsets[word_index + 1]] = False
        return RaggedArray(symbols, offsets).where(keep_mask)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or `NO_MERGE` if it has none."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], NO_MERGE)


def drop_overlapping_pairs(
    left_positions: np.ndarray, right_positions: np.ndarray
) -> np.ndarray:
    """Resolve overlapping pairs (as in 'aaa') leftmost first and return the remaining left positions.

    `left_positions` must be sorted in ascending order.
    """
    overlaps = right_positions[:-1] == left_positions[1:]
    if not overlaps.any():
        return left_positions
    indices = np.arange(len(left_positions))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return left_positions[(indices - run_starts) % 2 == 0]


def _unicode_to_byte_map() -> dict[int, int]:
    """Map code points from U+0100 up to the non-printable bytes they encode in .json files."""
    unprintable = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    return dict(enumerate(unprintable, 256))
