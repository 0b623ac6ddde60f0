r"""Pre-tokenization for byte-level BPE. Pre-tokens are referred to as words.

Words are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

The matches cover the text without gaps, and each word boundary depends only on neighbouring bytes.
Boundary detection is therefore vectorised over a whole block, with no Python object per word.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brackish.llm.ragged import RaggedArray

LETTER, NUMBER, SPACE, SYMBOL = range(4)
# Blocks share a word list until either limit is reached. Merging uses about 25 bytes per input byte.
BLOCKS_PER_WORD_LIST = 32
BYTES_PER_WORD_LIST = 12 * 2**20

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"
_NOT_ASCII, _LEAD_BYTE = 0x80, 0xC0


def byte_classes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte of UTF-8 text, the class of the character it belongs to."""
    ascii_classes = _character_classes(pa.array(map(chr, range(_NOT_ASCII)))).tobytes()
    classes = np.frombuffer(
        bytearray(data.data).translate(ascii_classes.ljust(256)), np.uint8
    )
    non_ascii = np.flatnonzero(data >= _NOT_ASCII)
    chars = RaggedArray(
        data[non_ascii],
        np.append(np.flatnonzero(data[non_ascii] >= _LEAD_BYTE), len(non_ascii)),
    )
    non_ascii_classes = _character_classes(chars.to_bytes().view(pa.large_string()))
    classes[non_ascii] = np.repeat(non_ascii_classes, chars.lengths())
    return classes


def split_words(
    texts: pa.Array, special_tokens: Collection[bytes] = ()
) -> tuple[pa.Array, RaggedArray]:
    """Split and dictionary-encode texts, returning the distinct words and each text's word indices.

    Each special token is a single word and acts as a text boundary for the surrounding text.
    """
    data, offsets = RaggedArray.of_bytes(texts)
    special_spans = _find_all(data, offsets, special_tokens)
    is_boundary = _word_boundaries(data, np.union1d(offsets, special_spans))
    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    word_offsets = np.flatnonzero(is_boundary)
    words = RaggedArray(data, word_offsets).to_bytes().dictionary_encode()
    return words.dictionary, RaggedArray(
        words.indices.to_numpy(), np.searchsorted(word_offsets, offsets)
    )


def split_words_batched(
    blocks: Iterator[pa.Array], special_tokens: Collection[bytes]
) -> Iterator[tuple[pa.Array, list[RaggedArray]]]:
    """Apply `split_words` to memory-bounded batches of blocks, sharing one word list per batch."""

    def split_next_batch() -> Iterator[tuple[pa.Array, RaggedArray]]:
        total_bytes = 0
        for texts in islice(blocks, BLOCKS_PER_WORD_LIST):
            words, encoded_texts = split_words(texts, special_tokens)
            yield words, encoded_texts
            if (total_bytes := total_bytes + words.nbytes) >= BYTES_PER_WORD_LIST:
                return

    while batch := list(split_next_batch()):
        shared = pa.concat_arrays([words for words, _ in batch]).dictionary_encode()
        index_maps = np.split(
            shared.indices.to_numpy(), np.cumsum([len(words) for words, _ in batch])
        )
        batch = [
            RaggedArray(new[old], offsets)
            for new, (_, (old, offsets)) in zip(index_maps, batch)
        ]
        yield shared.dictionary, batch


def _character_classes(chars: pa.Array) -> np.ndarray:
    masks = [
        pc.utf8_is_alpha(chars),
        pc.utf8_is_numeric(chars),
        pc.match_substring_regex(chars, _WHITE_SPACE),
    ]
    return np.select([*map(np.asarray, masks)], [LETTER, NUMBER, SPACE], SYMBOL).astype(
        np.uint8
    )


def _find_all(
    data: np.ndarray, offsets: np.ndarray, strings: Collection[bytes]
) -> np.ndarray:
    """Return the (start, end) spans of `strings` within each text, using leftmost-longest matching."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(strings, key=len, reverse=True)))
    )
    text_spans = pairwise(offsets.tolist()) if strings else ()
    spans = [
        match.span()
        for start, end in text_spans
        for match in pattern.finditer(data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _word_boundaries(data: np.ndarray, segment_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that are word boundaries. Words never span segments."""
    classes = byte_classes(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[segment_offsets] = True

    # A word starts where the character class changes, unless preceded by a plain space. A run of
    # whitespace followed by other text is split before its last character.
    is_last_space = (
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_boundary[1:-1]
    )
    is_boundary[1:-1] |= (classes[:-1] != classes[1:]) & (data[:-1] != ord(" "))
    is_boundary[:-2] |= is_last_space & (data[:-1] < _NOT_ASCII)
    multibyte_ends = np.flatnonzero(is_last_space & (data[:-1] >= _NOT_ASCII))
    is_boundary[
        multibyte_ends - np.where(data[multibyte_ends - 1] >= _LEAD_BYTE, 1, 2)
    ] = True

    apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
    bytes_left = (
        segment_offsets[np.searchsorted(segment_offsets, apostrophes, "right")]
        - apostrophes
    )
    for contraction in _CONTRACTIONS:
        matches = apostrophes[bytes_left >= len(contraction)]
        for offset, byte in enumerate(contraction):
            matches = matches[data[matches + offset] == byte]
        is_boundary[matches + 1] = False
        is_boundary[matches + len(contraction)] = True
    return is_boundary
