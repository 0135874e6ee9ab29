from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlens.llm.batches import CHUNK_BYTES, split_by_bytes
from rosterlens.llm.text_arrays import PackedTexts, Words

PARTS = [b"a", b"b", b"\x00", b"abcdefgh", "é".encode(), b" ", b" ", b"\n", b"\t"]
TEXTS = st.lists(
    st.lists(st.sampled_from(PARTS), max_size=40).map(b"".join), min_size=1
)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(PackedTexts(texts))
    raw_words = [word for text in texts for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    pairs = set(zip(raw_words, words.hashes.tolist(), strict=True))
    assert len(pairs) == len(set(raw_words)) == len(set(words.hashes.tolist()))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_repeated_windows_are_detected_per_text(texts, width):
    expected = []
    for tokens in map(bytes.split, texts):
        windows = [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]
        starts = [i for i, window in enumerate(windows) if Counter(windows)[window] > 1]
        expected.append(
            len({start + offset for start in starts for offset in range(width)})
        )
    words = Words(PackedTexts(texts))
    assert words.count_per_text(words.in_repeated_windows(width)).tolist() == expected


def test_split_by_bytes_limits_chunk_size_and_preserves_rows():
    texts = [
        b"x" * size for size in (0, 3 * CHUNK_BYTES, 5, *[CHUNK_BYTES // 4] * 9, 0)
    ]
    batch = pa.record_batch({"text": texts})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_by_bytes([batch, batch.slice(0, 0)])
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        chunk and np.sum([len(text) for text in chunk[:-1]]) < CHUNK_BYTES
        for chunk in chunks
    )
