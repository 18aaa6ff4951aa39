"""Characters, words and n-grams of a batch of texts, as flat NumPy arrays inside a task."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fourmill.shipping import register_module_by_value

register_module_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Unicode ranges of scripts written without spaces between words: Thai to Myanmar, Khmer, kana and
# Han, compatibility Han, half-width kana, and the two supplementary Han planes.
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [
        (0x0E00, 0x10A0),
        (0x1780, 0x1800),
        (0x2E80, 0xA000),
        (0xF900, 0xFB00),
        (0xFF66, 0xFFA0),
        (0x20000, 0x40000),
    ]
)


class Ragged(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray) -> "Ragged":
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        """Convert from an Arrow list column, treating nulls as empty rows."""
        return cls.of(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list column."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The zero-based index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def pick(self, indices: np.ndarray, values: np.ndarray | None = None) -> "Ragged":
        """Keep the entries at ascending ``indices``, optionally replacing them with ``values``."""
        values = self.values[indices] if values is None else values
        return Ragged(values, np.searchsorted(indices, self.offsets))

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` values that fits within a row."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.lengths - width + 1, 0))

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values in each row."""
        values = self.values.copy()
        bounds = self.offsets.tolist()
        for start, end in zip(bounds, bounds[1:]):
            values[start:end].sort()
        is_run_start = flag_run_starts(values)
        is_run_start[self.offsets[:-1][self.lengths > 0]] = True
        return Ragged(values, self.offsets).pick(np.flatnonzero(is_run_start))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.arange(lengths.sum()) + np.repeat(starts - ends + lengths, lengths)


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first position and each one that differs from its predecessor in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_run_start


def find_true_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of runs of true flags, split at row boundaries."""
    continues_run = np.zeros(len(flags) + 1, bool)
    np.logical_and(flags[1:], flags[:-1], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(flags & ~continues_run[:-1]),
        np.flatnonzero(flags & ~continues_run[1:]) + 1,
    )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Flag which of ``length`` positions are covered by any span. Spans may overlap."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def odd_constants(count: int, seed: int = 0) -> np.ndarray:
    """Generate pseudorandom odd 64-bit integers that are reproducible across machines."""
    return mix64((np.arange(1, count + 1, dtype=np.uint64) + (seed << 32)) * _GAMMA) | 1


def raw_bytes(column: pa.Array) -> Ragged:
    """Return the bytes of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(data or b"", np.uint8)
    return Ragged(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    encoded = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return [text.decode(errors="replace") for text in encoded]


def code_points(texts: list[str]) -> Ragged:
    """Return the Unicode code points of each text."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return Ragged.of(codes, list(map(len, texts)))


def translate(characters: Ragged, map_char: Callable[[str], int]) -> Ragged:
    """Map each character to an integer, calling ``map_char`` once per distinct character."""
    codes = characters.values.astype(np.intp)
    lookup = np.zeros(codes.max(initial=0) + 1, np.uint32)
    lookup[codes] = 1
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [map_char(chr(code)) for code in distinct_codes]
    return Ragged(lookup.take(codes), characters.offsets)


class Words(NamedTuple):
    """The words in a batch of texts, stored as spans of bytes or code points."""

    units: Ragged
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, without normalization."""
        units = raw_bytes(texts)
        in_word = (units.values != 0x20) & (units.values - np.uint8(0x09) > 0x0D - 0x09)
        return cls(units, *find_true_runs(in_word, units.offsets))

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercased runs of Unicode letters and digits."""
        units = translate(
            code_points(decode_strings(texts)),
            lambda c: c.isalnum() * ord(c.lower()[0]),
        )
        return cls(units, *find_true_runs(units.values > 0, units.offsets))

    def with_characters_apart(self) -> "Words":
        """Split unspaced scripts into single-character words. Expects the output of ``folded``."""
        codes, offsets = self.units
        unspaced = np.flatnonzero(codes >= _UNSPACED_SCRIPT_RANGES[0])
        unspaced = unspaced[
            np.searchsorted(_UNSPACED_SCRIPT_RANGES, codes[unspaced], side="right") % 2
            == 1
        ]
        if not len(unspaced):
            return self
        return Words(
            self.units,
            *find_true_runs(
                codes > 0, np.concatenate([offsets, unspaced, unspaced + 1])
            )
        )

    def hashes(self) -> Ragged:
        """Hash each full word to 64 bits, eight bytes at a time, returning one row per text."""
        itemsize = self.units.values.itemsize
        data = np.concatenate([self.units.values.view(np.uint8), np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(data) - 7, np.uint64, data, strides=1)

        def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[offsets] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            return mix64(chunks + remaining.view(np.uint64) * _GAMMA)

        starts = self.starts * itemsize
        sizes = (self.ends - self.starts) * itemsize
        hashes = hash_chunks(starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        extra_chunks = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(starts[word_idx] + offsets, sizes[word_idx] - offsets),
        )
        return self.units.pick(self.starts, hashes)


def window_hashes(
    tokens: np.ndarray, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Hash the ``width`` tokens at each start to 64 bits. ``seed`` selects the hash function."""
    hashes = tokens.astype(np.uint64, copy=False)
    span = 1
    for multiplier in odd_constants((width - 1).bit_length(), seed):
        step = min(span, width - span)
        combined = hashes[:-step] * multiplier
        combined += hashes[step:]
        hashes, span = combined, span + step
    return mix64(hashes[starts])


def shingles(tokens: Ragged, width: int) -> Ragged:
    """Hash every sliding window of each row. Short, non-empty rows are padded to one shingle."""
    lengths = tokens.lengths
    pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    if pad_lengths.any():
        pad_value = np.iinfo(tokens.values.dtype).max
        padded = np.insert(
            tokens.values, np.repeat(tokens.offsets[1:], pad_lengths), pad_value
        )
        tokens = Ragged.of(padded, lengths + pad_lengths)
    starts = tokens.window_starts(width)
    return tokens.pick(starts, window_hashes(tokens.values, starts, width))
