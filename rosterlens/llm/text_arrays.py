"""Flat arrays of bytes, words and hashes for vectorised processing of small text batches."""

import string
from collections.abc import Sequence

import numpy as np
import xxhash

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Later categories take precedence when a byte is listed more than once. A non-ASCII character is
# one "non_ascii" byte followed by "continuation" bytes.
BYTE_KINDS = {
    "other": bytes(range(128)),
    "space": WHITESPACE,
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": b"#*$%&|<>",
    "pause": b".,;:",
    "exclamation": b"!?",
    "continuation": bytes(range(0x80, 0xC0)),
    "non_ascii": bytes(range(0xC0, 0x100)),
}

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_KIND_NUMBERS = {
    code: idx for idx, codes in enumerate(BYTE_KINDS.values()) for code in codes
}
_KIND_OF_BYTE = bytes(_KIND_NUMBERS[code] for code in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a 64-bit bijection in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def is_repeated_in_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once within their group."""
    return is_repeated(hashes ^ mix64(group_ids))


def is_repeated(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that occur more than once."""
    order = np.argsort(keys)
    ties = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated = np.zeros(len(keys), bool)
    repeated[order[ties]] = repeated[order[ties + 1]] = True
    return repeated


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Flag which of ``size`` positions are covered by windows of ``width`` at unique ``starts``."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] += 1
    deltas[starts + width] -= 1
    return np.cumsum(deltas[:size]) > 0


class PackedTexts:
    """Byte strings concatenated into one buffer, each terminated by a newline."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.count = len(texts)
        self.lengths = np.fromiter(map(len, texts), np.int64, self.count)
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1
        self.raw = b"\n".join([*texts, b""])
        # Overlapping uint64 view of the eight bytes starting at each offset.
        self.octets = np.ndarray(len(self.raw), "<u8", self.raw + bytes(8), strides=1)

    def owner_of_bytes(self) -> np.ndarray:
        """Return the index of the text that each byte belongs to."""
        return np.repeat(np.arange(self.count), self.lengths + 1)

    def byte_counts(self) -> dict[str, np.ndarray]:
        """Return per-text byte counts for each category in ``BYTE_KINDS``."""
        bins = self.owner_of_bytes() * len(BYTE_KINDS)
        bins += np.frombuffer(self.raw.translate(_KIND_OF_BYTE), np.uint8)
        histogram = np.bincount(bins, minlength=self.count * len(BYTE_KINDS))
        counts = dict(
            zip(BYTE_KINDS, histogram.reshape(-1, len(BYTE_KINDS)).T, strict=True)
        )
        return counts | {"space": counts["space"] - 1}


def word_bounds(
    texts: PackedTexts, separators: bytes = WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words delimited by ``separators``."""
    is_word_byte = bytes(code not in separators for code in range(256))
    in_word = np.frombuffer(texts.raw.translate(is_word_byte), bool)
    bounds = np.flatnonzero(np.diff(in_word, prepend=False))
    return bounds[0::2], bounds[1::2]


class Words:
    """Texts tokenised on ``separators``, stored as a hash and a text index per word."""

    def __init__(self, texts: PackedTexts, separators: bytes = WHITESPACE) -> None:
        starts, ends = word_bounds(texts, separators)
        self.firsts = np.searchsorted(starts, texts.starts)
        self.counts = np.diff(self.firsts, append=len(starts))
        self.owners = np.repeat(np.arange(texts.count), self.counts)
        self.hashes = _span_hashes(texts, starts, ends)

    def of_text(self, text_idx: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.firsts[text_idx] :][: self.counts[text_idx]]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every ``width``-word n-gram within a single text."""
        count = max(len(self.hashes) - width + 1, 0)
        hashes = self.hashes[:count].copy()
        for offset in range(1, width):
            hashes *= GOLDEN_RATIO_64
            hashes += self.hashes[offset : offset + count]
        starts = np.flatnonzero(self.owners[:count] == self.owners[width - 1 :])
        return starts, mix64(hashes[starts])

    def in_repeated_windows(self, width: int) -> np.ndarray:
        """Return a mask of the words covered by a ``width``-word n-gram repeated in their text."""
        starts, hashes = self.windows(width)
        repeated_starts = starts[is_repeated_in_group(hashes, self.owners[starts])]
        return covered(repeated_starts, width, len(self.hashes))

    def same_as_previous(self) -> np.ndarray:
        """Return a mask of the words that equal the previous word in the same text."""
        mask = np.zeros(len(self.hashes), bool)
        mask[1:] = (np.diff(self.hashes) == 0) & (np.diff(self.owners) == 0)
        return mask

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.bincount(self.owners[mask], minlength=len(self.counts))


def _span_hashes(
    texts: PackedTexts, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash spans of up to 16 bytes as two integers, and rare longer ones singly with xxHash."""
    lengths = ends - starts
    hashes = mix64(texts.octets[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64)
    over_8_bytes = np.flatnonzero(lengths > 8)
    hashes[over_8_bytes] = mix64(
        hashes[over_8_bytes] ^ texts.octets[ends[over_8_bytes] - 8]
    )
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    spans = zip(
        starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist(), strict=True
    )
    digests = (xxhash.xxh3_64_intdigest(texts.raw[start:end]) for start, end in spans)
    hashes[over_16_bytes] = np.fromiter(digests, np.uint64, len(over_16_bytes))
    return hashes
