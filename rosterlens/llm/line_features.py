"""Line-level features for the quality model, computed from each line and its neighbours."""

from typing import NamedTuple

import numpy as np
import xxhash

from rosterlens.llm.text_arrays import PackedTexts, Words, is_repeated_in_group

# Features lie in [0, 1]. Copies clipped at these knots let the model fit piecewise-linear effects.
_KNOTS = (0.05, 0.15, 0.35, 0.65)
_PASSAGE_WORDS = 4


class LineFeatures(NamedTuple):
    """Per-line features for a batch of texts.

    Each row of ``features`` concatenates the features of the current, previous and next line.
    """

    owners: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


def extract_line_features(texts: list[bytes]) -> LineFeatures:
    """Extract features for each non-blank line; a text with none counts as one empty line."""
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] or [b""] for text in texts
    ]
    text_indices = np.repeat(np.arange(len(texts)), list(map(len, lines_per_text)))
    lines = [line.strip() for text_lines in lines_per_text for line in text_lines]
    packed = PackedTexts(lines)
    features = _features(lines, packed, text_indices)
    line_indices = np.arange(len(lines))
    prev_indices = line_indices - (np.diff(text_indices, prepend=-1) == 0)
    next_indices = line_indices + (np.diff(text_indices, append=-1) == 0)
    return LineFeatures(
        text_indices,
        packed.lengths,
        np.hstack([features, features[prev_indices], features[next_indices]]),
    )


def design_matrix(features: np.ndarray) -> np.ndarray:
    """Stack an intercept, all features, and the current line's features clipped at each knot."""
    line_features = features[:, : features.shape[1] // 3]
    clipped = [np.minimum(line_features / knot, 1) for knot in _KNOTS]
    return np.hstack([np.ones((len(features), 1)), features, *clipped])


def _features(
    lines: list[bytes], packed: PackedTexts, text_indices: np.ndarray
) -> np.ndarray:
    words = Words(packed)
    byte_counts = packed.byte_counts()
    n_chars = np.maximum(packed.lengths - byte_counts.pop("continuation"), 1)
    n_words = np.maximum(words.counts, 1)
    ngram_starts, ngram_hashes = words.windows(_PASSAGE_WORDS)
    line_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines)
    )
    repeated_words = [
        words.same_as_previous(),
        is_repeated_in_group(words.hashes, words.owners),
        ngram_starts[
            is_repeated_in_group(ngram_hashes, text_indices[words.owners[ngram_starts]])
        ],
    ]
    columns = [
        *(count / n_chars for count in byte_counts.values()),
        *(words.count_per_text(repeated) / n_words for repeated in repeated_words),
        np.log1p(words.counts) / 8,
        (n_chars - byte_counts["space"]) / n_words / 16,
        is_repeated_in_group(line_hashes, text_indices),
        [line.endswith((b".", b"?", b'."')) for line in lines],
        [line[:1].islower() for line in lines],
    ]
    return np.minimum(np.stack(columns, axis=1), 1).astype(np.float32)
