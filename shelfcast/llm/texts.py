"""Flat array representations of a batch of texts (as bytes) and its words (as hashes)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from shelfcast.llm.arrays import GOLDEN_RATIO_64, sliding_uint64, mix_hash64

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """Byte spans and 64-bit hashes of words. The words of text ``i`` start at ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Texts concatenated into one byte array. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased. Other characters are unchanged."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def words(self) -> Words:
        """Split the texts into words, as defined by ``WORD_PATTERN``."""
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        word_before = np.append(False, in_word)
        word_after = np.append(in_word, False)
        is_boundary = word_before != word_after
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & word_after)
        ends = np.flatnonzero(is_boundary & word_before)
        return Words(
            starts,
            ends,
            self._hash(starts, ends),
            np.searchsorted(starts, self.offsets),
        )

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash short words in vectorized 8-byte steps, and the rare long words individually."""
        blocks = sliding_uint64(self.data)
        lengths = ends - starts
        hashes = lengths.view(np.uint64) * GOLDEN_RATIO_64
        hashes = mix_hash64(
            hashes ^ (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            pending = np.flatnonzero(lengths > offset)
            mask = _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            hashes[pending] = mix_hash64(
                hashes[pending] ^ (blocks[starts[pending] + offset] & mask)
            )
        for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(self.data[starts[i] : ends[i]])
        return hashes
