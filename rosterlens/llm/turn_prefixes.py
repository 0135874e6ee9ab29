"""Turn numbering and prefix hashing for conversations.

Turns are range-partitioned, so a long conversation is spread across multiple tasks. Each prefix is
identified by a polynomial rolling hash of its turns, which lets a task start mid-conversation. The
hash of the preceding turns is combined in afterwards, using one summary row per partition.
"""

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, unhex, when

from rosterlens.functions.literals import constant
from rosterlens.llm import corpus
from rosterlens.llm.batches import split_by_bytes
from rosterlens.llm.tables import materialise
from rosterlens.operators.ordered import SLICE, range_partition

_PREFIX_BYTES = 16
EMPTY_PREFIX = bytes(_PREFIX_BYTES)

# Rolling hash parameters: a Mersenne prime modulus and an arbitrary base below it.
_MODULUS = 2**127 - 1
_BASE = 0x4F1BBCDCBFA53E0AF9CE60302E76E41B

_ORDER = ("conv_id", "turn", "role", "text")


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Return each turn with its 1-based ``depth``, ``n_words`` and prefix hash (``node``).

    ``turns`` has an integer ``conv_id``, a ``turn``, a ``role`` and a ``text``. Each conversation
    is ordered by turn (nulls first), then by role and text (nulls treated as empty). Two turns
    share a node if their conversations have the same roles and texts up to and including them.
    Duplicate rows count as separate turns, and rows with a null ``conv_id`` are dropped.
    """
    cleaned = turns.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("bigint"),
        "turn",
        coalesce("role", lit("")).cast("binary").alias("role"),
        corpus.text_bytes(),
    )
    ordered = (
        range_partition(cleaned, *_ORDER).sortWithinPartitions(*_ORDER).drop("turn")
    )
    schema = f"{ordered.schema.toDDL()}, depth bigint, node binary, n_words bigint"
    local_prefixes = materialise(ordered.mapInArrow(_local_prefixes, schema), "turns")

    last_turn = F.max(struct("conv_id", "depth", "node"))
    last_turn_per_partition = sorted(
        local_prefixes.groupBy(SLICE).agg(last_turn).collect()
    )
    ddl = "array<struct<conv_id: bigint, depth: bigint, node: string>>"
    preceding = constant(_preceding_prefixes(last_turn_per_partition), ddl)[col(SLICE)]
    prefix = when(preceding["conv_id"] == col("conv_id"), preceding)
    prepend_prefix_udf = arrow_udf(_prepend_prefix, "binary")
    return local_prefixes.select(
        "conv_id",
        (col("depth") + coalesce(prefix["depth"], lit(0))).alias("depth"),
        prepend_prefix_udf(unhex(prefix["node"]), "depth", "node").alias("node"),
        "n_words",
        col("role").cast("string"),
        col("text").cast("string"),
    )


def _local_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute depths and prefix hashes as if every conversation started in this partition."""
    current_conv_id, depth, state = None, 0, 0
    for chunk in split_by_bytes(batches):
        turns = chunk.select(["conv_id", "role", "text"]).to_pydict()
        results = []
        for conv_id, role, text in zip(*turns.values(), strict=True):
            if conv_id != current_conv_id:
                current_conv_id, depth, state = conv_id, 0, 0
            digest = hashlib.sha256(b"%d:%b%b" % (len(role), role, text)).digest()
            depth = depth + 1
            state = (state * _BASE + int.from_bytes(digest)) % _MODULUS
            results.append((depth, state.to_bytes(_PREFIX_BYTES), len(text.split())))
        columns = [*chunk.columns, *map(pa.array, zip(*results, strict=True))]
        yield pa.record_batch(
            columns, [*chunk.column_names, "depth", "node", "n_words"]
        )


def _preceding_prefixes(last_turns: Iterable[tuple]) -> list[dict | None]:
    """Return, for each partition, the cumulative prefix of the last turn before it."""
    prefixes, previous = [], None
    for index, (conv_id, depth, node) in last_turns:
        prefixes += [previous] * (index + 1 - len(prefixes))
        if previous and previous["conv_id"] == conv_id:
            node = _combine_prefix_hashes(bytes.fromhex(previous["node"]), depth, node)
            depth += previous["depth"]
        previous = {"conv_id": conv_id, "depth": depth, "node": node.hex()}
    return prefixes


def _prepend_prefix(before: pa.Array, turns: pa.Array, nodes: pa.Array) -> pa.Array:
    has_prefix = before.is_valid()
    args = (column.filter(has_prefix).to_pylist() for column in (before, turns, nodes))
    return pc.replace_with_mask(
        nodes, has_prefix, pa.array(map(_combine_prefix_hashes, *args), nodes.type)
    )


def _combine_prefix_hashes(before: bytes, turns: int, after: bytes) -> bytes:
    """Combine the prefix hash ``before`` with ``after``, the hash of the next ``turns`` turns."""
    combined = int.from_bytes(before) * pow(_BASE, turns, _MODULUS) + int.from_bytes(
        after
    )
    return (combined % _MODULUS).to_bytes(_PREFIX_BYTES)
