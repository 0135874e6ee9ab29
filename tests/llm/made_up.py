"""Helpers for building small test corpora. All text here is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.struct(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "doc_key",
    "row",
    "node",
    "members",
    "size",
    "kept",
    "score",
    "seed",
    "copies",
    "repeat",
    "copy",
    "position",
    "number",
    "start",
    "name",
    "host",
    "origin",
    "_salt",
    "_slice",
    "a.b",
)

_SYLLABLES = "ka lo mi ne su ta ri vo be du sché ña zö pe gu".split()


def generate_text(seed, words):
    """Generate pseudo-words; texts from different seeds share no long word n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(words)
    )


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = generate_text(rng.random(), 1)
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def table(spark, rows, kind=DOCUMENTS_SCHEMA, partitions=3):
    """Create a DataFrame from tuples, padding missing trailing fields with nulls."""
    padded_rows = [(*row, *[None] * (kind.num_fields - len(row))) for row in rows]
    df = spark.createDataFrame(pa.Table.from_struct_array(pa.array(padded_rows, kind)))
    return df.coalesce(partitions)


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_rows():
    """Build rows with nulls in every column, blank and long texts, ties and duplicate IDs/rows."""
    return [
        (9001, None, "odd"),
        (9002, "", "odd"),
        (9003, " \t\r\n\v\f\n", None),
        (None, generate_text("no id", 60), "odd"),
        (None, None, None),
        (9004, generate_text("repeated row", 60), "odd"),
        (9004, generate_text("repeated row", 60), "odd"),
        (9005, generate_text("shared id", 60), None),
        (9005, generate_text("other text", 60), "odd"),
        (
            9006,
            "\n".join(generate_text(f"long {line}", 100) for line in range(300)),
            "odd",
        ),
        (9007, "x" * 30_000, "odd"),
        (9008, "Ünï CODE 😀 漢字\x00nul é " + generate_text("unicode", 30), "ödd"),
        (-(2**63), "tie", "odd"),
        (2**63 - 1, "tie", "odd"),
    ]


def sort_rows(rows):
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def components(nodes, edges):
    """Map each node to its connected component using breadth-first search."""
    adjacency = {node: set() for node in nodes}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    component_by_node = {}
    for node in nodes:
        if node not in component_by_node:
            visited, frontier = {node}, {node}
            while (
                frontier := {
                    neighbour for src in frontier for neighbour in adjacency[src]
                }
                - visited
            ):
                visited |= frontier
            component_by_node |= dict.fromkeys(visited, frozenset(visited))
    return component_by_node
