import base64
from collections import Counter

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, struct, transform

from rosterlens.llm import token_counts as counting
from rosterlens.llm.token_counts import (
    Tokenizer,
    field_sections,
    line_sections,
    count_tokens,
)
from tests.llm.made_up import (
    make_edge_case_rows,
    sort_rows,
    table,
    with_conflicting_columns,
)

REFERENCE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Synthetic BPE vocabulary: all single bytes plus a few merges, one of which ends mid-character.
MERGES = [b"ka", b" ka", b"lo", b"kalo", b" kalo", b"\n\n", b"  ", b"    ", b"h\xc3"]
RANKS = {
    token: rank
    for rank, token in enumerate([*(bytes([n]) for n in range(256)), *MERGES])
}
ENCODING = tiktoken.Encoding(
    "", pat_str=REFERENCE_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
TOKENIZER = Tokenizer(RANKS)


def reference_spans(text):
    byte_to_char = [i for i, character in enumerate(text) for _ in character.encode()]
    spans, offset = [], 0
    for token in ENCODING.decode_tokens_bytes(ENCODING.encode_ordinary(text)):
        spans.append((byte_to_char[offset], byte_to_char[offset + len(token) - 1] + 1))
        offset += len(token)
    return spans


def reference_section_choice(sections, rule):
    majority_section = Counter(sections).most_common(1)[0][0]
    return {"first": sections[0], "last": sections[-1], "majority": majority_section}[
        rule
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(["ka", "lo", " ", "\n", "hé", "😀", "'s", "7", " " * 255]))
)
def test_character_spans_match_token_byte_ranges(parts):
    starts, ends = TOKENIZER.character_spans("".join(parts))
    assert list(zip(starts, ends, strict=True)) == reference_spans("".join(parts))


def test_encodes_millions_of_consecutive_spaces():
    assert TOKENIZER.character_spans(" " * 2_000_000 + "a")[1][-1] == 2_000_001


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 7), max_size=12),
    st.lists(st.integers(0, 4), max_size=25),
    st.sampled_from(counting.BORDER_RULES),
)
def test_tokens_spanning_sections_follow_boundary_rule(
    token_lengths, section_lengths, rule
):
    lengths = [*section_lengths, 100]
    char_to_section = [i for i, length in enumerate(lengths) for _ in range(length)]
    ends = np.cumsum(token_lengths, dtype=int)
    starts = ends - np.array(token_lengths, int)
    token_sections = [
        char_to_section[start:end] for start, end in zip(starts, ends, strict=True)
    ]
    assigned, crossing = counting.assign_tokens_to_sections(
        starts, ends, np.cumsum(lengths), rule
    )
    assert assigned.tolist() == [
        reference_section_choice(sections, rule) for sections in token_sections
    ]
    assert crossing.tolist() == [
        i for i, sections in enumerate(token_sections) if sections[0] != sections[-1]
    ]


def test_line_token_counts_sum_to_document_total(spark):
    rows = [(1, "kalo ka\n\n\nkalo\n"), *make_edge_case_rows()]
    expected = []
    for doc_id, text, *_ in rows:
        lines = [] if text is None else text.split("\n")
        char_to_line = [i for i, line in enumerate(lines) for _ in range(len(line) + 1)]
        token_lines = [
            char_to_line[start:end] for start, end in reference_spans(text or "")
        ]
        counts = Counter(
            reference_section_choice(indices, "majority") for indices in token_lines
        )
        n_crossing = sum(indices[0] != indices[-1] for indices in token_lines)
        expected.append(
            (
                doc_id,
                len(token_lines),
                n_crossing,
                0,
                [counts[n] for n in range(len(lines))],
            )
        )
    result_df = count_tokens(
        with_conflicting_columns(table(spark, rows)), line_sections(), TOKENIZER
    )
    result_df = result_df.withColumn("sections", col("sections.n_tokens"))
    assert sort_rows(result_df.collect()) == sort_rows(expected)
    assert expected[0] == (1, 6, 1, 0, [3, 0, 1, 2, 0])


def test_field_token_counts_use_concatenated_text(spark):
    fields = {"title": lit("ka"), "note": col("source"), "body": col("text")}
    text, sections = field_sections(fields, separator=" ")
    concatenated_df = table(spark, [(1, "kalo lo")]).withColumns(
        {"text": text, "parts": sections}
    )
    for rule, counts in {"majority": (1, 3), "first": (2, 2)}.items():
        actual = count_tokens(concatenated_df, col("parts"), TOKENIZER, rule).first()[
            "sections"
        ]
        assert list(map(tuple, actual)) == [
            ("title", 0, 3, counts[0]),
            ("body", 3, 10, counts[1]),
        ]


def test_tokens_outside_sections_are_unassigned(spark):
    lengths = array(lit(None), lit(-3), lit(4))
    sections = transform(
        lengths, lambda n: struct(lit("x").alias("name"), n.alias("length"))
    )
    row = count_tokens(table(spark, [(1, "kalo ka ka")]), sections, TOKENIZER).first()
    assert (
        [section["n_tokens"] for section in row["sections"]],
        row["n_unassigned"],
    ) == ([0, 0, 1], 2)


def test_loads_vocabulary_from_path_or_env_var(tmp_path, monkeypatch):
    lines = [
        b"%b %d\n" % (base64.b64encode(token), rank) for token, rank in RANKS.items()
    ]
    (tmp_path / counting.DEFAULT_VOCABULARY).write_bytes(b"".join(lines))
    monkeypatch.setenv(counting.TOKENIZER_DIR_ENV_VAR, str(tmp_path))
    assert Tokenizer.load() == TOKENIZER
    monkeypatch.delenv(counting.TOKENIZER_DIR_ENV_VAR)
    assert Tokenizer.load(tmp_path / counting.DEFAULT_VOCABULARY) == TOKENIZER
    with pytest.raises(ValueError, match=counting.TOKENIZER_DIR_ENV_VAR):
        Tokenizer.load()
