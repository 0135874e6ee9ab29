"""Build connected components of verified near duplicates from MinHash buckets.

The result is equivalent to verifying every pair in every bucket, but a bucket of near duplicates
costs only one comparison per member:

1. Each member is verified against its bucket's pivot, and the confirmed edges form components.
2. Members of a bucket that are still in different components go through two filters with no false
   negatives. Of the remaining pairs between two components, the most likely match is verified
   first, and the rest only if it fails. The confirmed edges merge those components.

The first filter needs no pairwise comparison. Like prefix filtering, it uses a node's rarest
shingles: those unique to it are in its symmetric difference with every other node. In a linked
pair, at least one node's unique shingles fit within its half of the allowed difference, so pages
that share a template but have too much unique content are never paired. Only the remaining nodes
go through the bitmap filter, in evenly sized blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_union,
    arrays_overlap,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from rosterlens.llm.components import (
    connected_components,
    map_to_components,
    update_components,
)
from rosterlens.llm.crowds import SkewedKeys
from rosterlens.llm.tables import MEMBERS, join_groups, member_count, materialise

# Approximate number of bucket members per block. Each block is filtered in its own task.
BLOCK_MEMBERS = 256

_BITMAP = [f"word{i}" for i in range(32)]
_SIDES = ("left", "right")
_GAP = ("lower_component", "upper_component")


@dataclass(frozen=True)
class Similarity:
    """Links two texts if the Jaccard similarity of their shingles is at least ``threshold``.

    ``shingled`` converts the named text columns of distinct rows to shingle arrays, which may
    contain duplicates. ``overlap`` is an optional fast path that computes the intersection
    (``shared``) and ``union`` sizes for two texts.
    """

    shingled: Callable[[DataFrame, Sequence[str]], DataFrame]
    threshold: float
    overlap: Callable[[Column, Column], Column] | None = None

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(f"the threshold must lie in (0, 1], not {self.threshold}")

    def reached(self, shared: Column, union: Column) -> Column:
        """Return whether ``shared / union`` meets the threshold, using exact integer arithmetic."""
        numerator, denominator = self._ratio()
        return shared.cast("bigint") * denominator >= union.cast("bigint") * numerator

    def leeway(self, difference_size: Column, total_size: Column) -> Column:
        """Return the slack against the threshold, which is negative if two sets cannot be linked.

        The sets have ``total_size`` shingles combined and differ in ``difference_size`` of them.
        """
        numerator, denominator = self._ratio()
        return total_size.cast("bigint") * (
            denominator - numerator
        ) - difference_size.cast("bigint") * (denominator + numerator)

    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def shared_buckets(signatures: DataFrame) -> DataFrame:
    """Explode ``(node, buckets)`` into ``(bucket, node, pivot)``, dropping singleton buckets."""
    members = signatures.select("node", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        member_count(), F.min("node").alias("pivot")
    )
    shared = materialise(buckets.filter(col(MEMBERS) > 1), "buckets")
    joined = join_groups(members, shared, ["bucket"], ["node"], unsorted=True)
    return materialise(joined.drop(MEMBERS), "members")


def find_similarity_components(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``(node, component)`` for every node linked to another member of a bucket.

    ``members`` comes from ``shared_buckets``; ``texts`` is a materialised table of their texts.
    """
    non_pivots = members.filter(col("node") != col("pivot"))
    pivot_pairs = non_pivots.select(
        col("pivot").alias("left"), col("node").alias("right")
    ).distinct()
    components = connected_components(
        _select_edges(_verify_pairs(pivot_pairs, texts, similarity))
    )

    labelled = non_pivots.select("bucket", "node", col("node").alias("component"))
    unresolved = _multi_component_bucket_members(
        materialise(map_to_components(labelled, "component", components), "members")
    )
    if unresolved.isEmpty():
        return components
    nodes = unresolved.groupBy("node").agg(collect_list("bucket").alias("buckets"))
    bitmaps = materialise(
        _with_shingle_bitmaps(texts.join(nodes, "node"), similarity), "bitmaps"
    )
    eligible_members = _assign_blocks(
        unresolved.join(bitmaps.select("node", "leeway"), "node")
    )
    candidates = _screened_pairs(eligible_members.join(bitmaps, "node"), similarity)
    edges = _find_connecting_edges(materialise(candidates, "pairs"), texts, similarity)
    return components if edges.isEmpty() else update_components(components, edges)


def _find_connecting_edges(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges that merge the same components as verifying all ``candidates`` would.

    A node bordering a large component is similar to many of its members, but one edge is enough.
    """
    best_pair = F.min(struct("flips", *_SIDES)).alias("pair")
    component_pairs = candidates.groupBy(*_GAP).agg(member_count(), best_pair)
    checked_pairs = _verify_pairs(
        component_pairs.select(*_GAP, MEMBERS, "pair.left", "pair.right"),
        texts,
        similarity,
    )
    unresolved = checked_pairs.filter(~col("linked") & (col(MEMBERS) > 1)).select(
        *_GAP, MEMBERS
    )
    if unresolved.isEmpty():
        return _select_edges(checked_pairs)
    fallback_pairs = join_groups(candidates, unresolved, _GAP, _SIDES).select(*_SIDES)
    return _select_edges(checked_pairs).union(
        _select_edges(_verify_pairs(fallback_pairs, texts, similarity))
    )


def _select_edges(checked_pairs: DataFrame) -> DataFrame:
    return checked_pairs.filter("linked").select(*_SIDES)


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add a ``linked`` column indicating whether a pair's full shingle sets meet the threshold."""
    pairs, columns = materialise(pairs, "pairs"), pairs.columns
    skewed_keys = SkewedKeys.of(pairs, *_SIDES)
    for side in _SIDES:
        side_texts = texts.select(
            col("node").alias(side), col("text").alias(f"{side}_set")
        )
        pairs = skewed_keys.join(pairs, side_texts, side, _SIDES, hint="merge")
    if similarity.overlap:
        overlap = similarity.overlap(col("left_set"), col("right_set"))
        checked_pairs = pairs.withColumn(
            "linked", similarity.reached(overlap["shared"], overlap["union"])
        )
    else:
        checked_pairs = _verify_pairs_as_arrays(pairs, similarity)
    return materialise(checked_pairs.select(*columns, "linked"), "verdicts")


def _verify_pairs_as_arrays(pairs: DataFrame, similarity: Similarity) -> DataFrame:
    sets = similarity.shingled(pairs, ["left_set", "right_set"])
    left_size, right_size = (
        size(array_distinct(name)) for name in ("left_set", "right_set")
    )
    sets = sets.withColumn("union", size(array_union("left_set", "right_set")))
    union = col("union")
    # Counting duplicates gives an upper bound on the intersection, which rejects most non-matches.
    may_link = similarity.reached(size("left_set") + size("right_set") - union, union)
    linked = when(may_link, similarity.reached(left_size + right_size - union, union))
    return sets.withColumn("linked", linked.otherwise(False))


def _multi_component_bucket_members(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, flagging those outside the largest component."""
    component_sizes = members.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias(MEMBERS),
        F.max(struct("count", "component")).alias("largest"),
    )
    mixed_buckets = materialise(
        buckets.filter(col("largest.count") < col(MEMBERS)), "buckets"
    )
    is_minority = (col("component") != col("largest.component")).alias("is_stray")
    flagged = join_groups(members, mixed_buckets, ["bucket"], ["node"]).select(
        *members.columns, is_minority
    )
    return materialise(flagged, "members")


def _with_shingle_bitmaps(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Replace ``text`` with its shingle set's size, slack (``leeway``) and bitmap.

    Each shingle toggles one bit of the bitmap. Only shingles unique to one of these nodes reduce
    its ``leeway``, so two nodes can be linked only if their values sum to at least 0.
    """
    shingle = explode(array_distinct("text")).alias("shingle")
    shingles = similarity.shingled(
        materialise(nodes.select("node", "text"), "texts"), ["text"]
    )
    hashes = shingles.select("node", shingle).select(
        "node", xxhash64("shingle").alias("hash")
    )
    bit_index = pmod("hash", lit(64 * len(_BITMAP))).cast("int").alias("place")
    shingle_bits = hashes.select("node", bit_index)
    shingle_bits = shingle_bits.selectExpr(
        "node", "place >> 6 AS word", "shiftleft(1L, place & 63) AS bit"
    )
    bitmap_words = [
        bit_xor(when(col("word") == i, col("bit")).otherwise(0)).alias(name)
        for i, name in enumerate(_BITMAP)
    ]
    bitmaps = shingle_bits.groupBy("node").agg(count("*").alias("size"), *bitmap_words)
    shingle_frequencies = hashes.groupBy("hash").agg(
        member_count(), F.min("node").alias("node")
    )
    unique_counts = (
        shingle_frequencies.filter(col(MEMBERS) == 1).groupBy("node").count()
    )
    slack = similarity.leeway(coalesce("count", lit(0)), col("size"))
    joined = (
        nodes.drop("text").join(bitmaps, "node").join(unique_counts, "node", "left")
    )
    return joined.withColumn("leeway", slack).drop("count")


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each still-linkable member a ``block`` and the number of ``blocks`` to probe.

    Members with non-negative slack get the first blocks and probe every block. The rest get the
    later blocks and probe only those first blocks.
    """
    has_slack = col("leeway") >= 0
    members = materialise(members, "members")
    buckets = members.groupBy("bucket").agg(
        member_count(),
        F.max("leeway").alias("most_leeway"),
        ceil(count_if(has_slack) / BLOCK_MEMBERS).alias("near"),
        ceil(count_if(~has_slack) / BLOCK_MEMBERS).alias("far"),
    )
    buckets = materialise(buckets.filter("near > 0"), "buckets")
    joined = join_groups(members, buckets, ["bucket"], ["node"])
    near_blocks = col("near")
    far_blocks = col("far")
    node_hash = xxhash64("node")
    return joined.filter(col("leeway") + col("most_leeway") >= 0).select(
        *members.drop("leeway").columns,
        when(has_slack, pmod(node_hash, near_blocks))
        .otherwise(near_blocks + pmod(node_hash, far_blocks))
        .alias("block"),
        when(has_slack, near_blocks + far_blocks)
        .otherwise(near_blocks)
        .alias("blocks"),
    )


def _screened_pairs(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return candidate pairs between ``is_stray`` members and members of other components.

    Shared shingles toggle the same bits on both sides, so the Hamming distance between two bitmaps
    is a lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo,
    "Bitmap filter"). The filter is part of the join condition, so rejected pairs are never emitted.
    Each pair is emitted only from its first shared bucket.
    """
    # A struct of non-null fields is read lazily, by generated code that the JVM can compile.
    members = (
        members.fillna(0, _BITMAP).withColumn("bits", struct(*_BITMAP)).drop(*_BITMAP)
    )
    probe_block = explode(sequence(lit(0), col("blocks") - 1))
    earlier_buckets = F.filter("buckets", lambda bucket: bucket < col("bucket"))
    minority_members = members.filter("is_stray").withColumn("earlier", earlier_buckets)
    minority_members = minority_members.withColumn("block", probe_block).alias("stray")
    all_members = members.alias("other")

    is_new_pair = expr(
        "stray.component != other.component AND (NOT other.is_stray OR stray.node < other.node)"
    )
    hamming_distance = expr(
        " + ".join(
            f"bit_count(stray.bits.{name} ^ other.bits.{name})" for name in _BITMAP
        )
    )
    min_difference = greatest(hamming_distance, expr("abs(stray.size - other.size)"))
    may_link = similarity.leeway(min_difference, expr("stray.size + other.size")) >= 0
    shares_earlier_bucket = arrays_overlap("stray.earlier", "other.buckets")
    pairs = minority_members.join(all_members.hint("merge"), ["bucket", "block"])
    has_slack = expr("stray.leeway + other.leeway >= 0")
    candidates = pairs.filter(
        has_slack & is_new_pair & may_link & ~shares_earlier_bucket
    )
    component_pair = (
        func("stray.component", "other.component") for func in (least, greatest)
    )
    # Recompute the distance in a lambda so that the join's generated code does not grow too large.
    xor_words = array(
        *(expr(f"stray.bits.{name} ^ other.bits.{name}") for name in _BITMAP)
    )
    output_distance = aggregate(
        xor_words, lit(0), lambda acc, word: acc + bit_count(word)
    )
    return candidates.select(
        "other.node", "stray.node", *component_pair, output_distance
    ).toDF(*_SIDES, *_GAP, "flips")
