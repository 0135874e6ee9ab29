"""Token counts per document field or section, computed by tokenizing the full text once.

Tokens can span section boundaries, so tokenizing sections separately would produce different tokens
from those a model sees. Here, the counts always sum to the document's actual token count.
"""

import base64
import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, lit, split, struct, transform, when

from rosterlens.llm import corpus
from rosterlens.llm.batches import to_list_array, with_computed_columns

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
BORDER_RULES = ("majority", "first", "last")

# Pre-tokenization pattern for byte-level BPE. Whitespace is matched in chunks of 256 characters,
# which gives the same splits but prevents long runs from overflowing the regex engine's stack.
SPLIT_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)"
    r"|(?:(?>\s{256})(?=\s\s))*\s+(?!\S)|\s+"
)


@dataclass
class Tokenizer:
    """A byte-level BPE tokenizer that treats special token strings as ordinary text."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, path: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a ``.tiktoken`` rank file, by default from the ``TOKENIZER_DIR`` directory."""
        if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"give the path of a vocabulary or set {TOKENIZER_DIR_ENV_VAR}"
            )
        file = Path(path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY))
        entries = map(bytes.split, filter(bytes.strip, file.read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def character_spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end character offsets of each token.

        Spans overlap when a multi-byte character is split across tokens.
        """
        tokens = self._encoding.encode_to_numpy(text, disallowed_special=())
        char_counts, starts_mid_char = self._shapes[:, tokens]
        ends = np.cumsum(char_counts)
        return ends - char_counts - starts_mid_char, ends

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = dict(self.ranks)
        return tiktoken.Encoding(
            "", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _shapes(self) -> np.ndarray:
        continuation_bytes = bytes(range(0x80, 0xC0))
        token_stats = np.zeros((2, max(self.ranks.values()) + 1), np.int64)
        token_stats[:, list(self.ranks.values())] = [
            [len(token.translate(None, continuation_bytes)) for token in self.ranks],
            [token[:1] in continuation_bytes for token in self.ranks],
        ]
        return token_stats


def field_sections(
    fields: Mapping[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate the named fields, skipping nulls, and return the text and its sections."""
    structs = [
        struct(lit(name).alias("name"), fields[name].alias("text")) for name in fields
    ]
    non_null = F.filter(array(*structs), lambda x: x["text"].isNotNull())
    sections = transform(non_null, lambda x: _section(x["name"], x["text"], separator))
    return concat_ws(separator, *fields.values()), sections


def line_sections(text: Column | str = "text") -> Column:
    """Return one section per line, newline included: first ``heading``, then ``body`` lines."""

    def to_section(line: Column, index: Column) -> Column:
        return _section(when(index == 0, "heading").otherwise("body"), line, "\n")

    return transform(split(text, "\n"), to_section)


def count_tokens(
    documents: DataFrame,
    sections: Column,
    tokenizer: Tokenizer,
    border_rule: str = "majority",
) -> DataFrame:
    """Tokenize each document once and assign every token to exactly one section.

    ``sections`` is an array of ``(name, length)`` describing consecutive character ranges from the
    start of the text, as built by ``line_sections`` or ``field_sections``. Tokens are assigned in
    the task that tokenizes the text, so they are never shuffled. For a token that crosses a section
    boundary, ``border_rule`` selects the section containing the ``majority`` of its characters
    (ties go to the earlier section), its ``first`` character or its ``last`` character.

    Returns one row per input row with ``doc_id``, ``n_tokens``, ``n_crossing``, ``n_unassigned``
    (tokens after the last section) and ``sections`` as ``(name, start, stop, n_tokens)``.

    Null text and null sections are treated as empty, and null or negative lengths as 0. Sections
    are clipped to the end of the text. Null ids are allowed, duplicate rows get identical results,
    long texts are not truncated, and other columns are ignored. Empty input returns no rows.
    """
    if border_rule not in BORDER_RULES:
        raise ValueError(
            f"border_rule must be one of {BORDER_RULES}, not {border_rule!r}"
        )
    df = documents.select("doc_id", corpus.text_bytes(), sections.alias("sections"))
    df = df.select("doc_id", "text", "sections.name", "sections.length")
    return with_computed_columns(
        df,
        partial(_count, tokenizer=tokenizer, border_rule=border_rule),
        "n_tokens bigint, n_crossing bigint, n_unassigned bigint, "
        "sections array<struct<name: string, start: bigint, stop: bigint, n_tokens: bigint>>",
        inputs=("text", "name", "length"),
    )


def assign_tokens_to_sections(
    starts: np.ndarray, ends: np.ndarray, stops: np.ndarray, border_rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Assign token spans to the sections that end at ``stops``.

    Returns each token's section index and the indices of the tokens that cross a boundary.
    """
    assigned = np.searchsorted(stops, starts, side="right")
    crossing = np.flatnonzero(ends > stops[assigned])
    last_section = np.searchsorted(stops, ends[crossing])
    if border_rule == "last":
        assigned[crossing] = last_section
    elif border_rule == "majority":
        n_spanned = last_section - assigned[crossing] + 1
        offsets = np.cumsum(n_spanned) - n_spanned
        tokens = np.repeat(crossing, n_spanned)
        sections = np.arange(len(tokens)) + np.repeat(
            assigned[crossing] - offsets, n_spanned
        )
        begins = np.append(0, stops)[sections]
        overlaps = np.minimum(ends[tokens], stops[sections]) - np.maximum(
            starts[tokens], begins
        )
        assigned[crossing] = sections[np.lexsort((-overlaps, tokens))[offsets]]
    return assigned, crossing


def _section(name: Column, text: Column, separator: str) -> Column:
    return struct(name.alias("name"), (F.length(text) + len(separator)).alias("length"))


def _count(
    texts: list[bytes],
    names: list,
    lengths: list,
    tokenizer: Tokenizer,
    border_rule: str,
) -> tuple:
    """Count the tokens per section for a batch of texts.

    Offsets are shifted as if the texts were concatenated. Each text gets an extra trailing section
    for any characters that its named sections do not cover.
    """
    spans, stops, text_lengths = [], [], []
    for raw, section_lengths in zip(texts, lengths, strict=True):
        text = raw.decode(errors="replace")
        spans.append(tokenizer.character_spans(text))
        clamped_lengths = [max(length or 0, 0) for length in section_lengths or ()]
        stops.append(np.minimum(np.cumsum([*clamped_lengths, len(text)]), len(text)))
        text_lengths.append(len(text))
    docs = np.arange(len(texts))
    offsets = np.cumsum(text_lengths) - text_lengths
    n_tokens = [len(starts) for starts, _ in spans]
    token_docs = np.repeat(docs, n_tokens)
    section_docs = np.repeat(docs, list(map(len, stops)))
    starts, ends = np.hstack(spans) + offsets[token_docs]
    stops = np.concatenate(stops) + offsets[section_docs]

    assigned, crossing = assign_tokens_to_sections(starts, ends, stops, border_rule)
    counts = np.bincount(assigned, minlength=len(stops))
    is_named = np.diff(section_docs, append=len(texts)) == 0
    stats = (
        np.append(0, stops[:-1]) - offsets[section_docs],
        stops - offsets[section_docs],
        counts,
    )
    flat_names = pa.array(
        [name for doc_names in names for name in doc_names or ()], pa.string()
    )
    sections = pa.StructArray.from_arrays(
        [flat_names, *(values[is_named] for values in stats)],
        ["name", "start", "stop", "n_tokens"],
    )
    n_crossing = np.bincount(token_docs[crossing], minlength=len(texts))
    return (
        n_tokens,
        n_crossing,
        counts[~is_named],
        to_list_array(sections, section_docs[is_named], len(texts)),
    )
