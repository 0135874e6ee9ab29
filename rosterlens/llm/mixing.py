"""Mix sources to target weights using systematic sampling, without Python UDFs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    when,
)

from rosterlens.functions.draws import DEFAULT_SEED, ticket, uniform
from rosterlens.llm import corpus
from rosterlens.llm.corpus import KEY
from rosterlens.llm.tables import join_groups, member_count, materialise
from rosterlens.operators.ordered import with_row_numbers, with_exclusive_running_sums

# Expected copies are summed as decimals, so the sums are exact and order-independent.
_COPIES_TYPE = "decimal(18, 12)"
_WEIGHT_TYPE = "decimal(28, 12)"


def build_mixing_plan(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each document's copy count in a mix of ``share`` times the corpus word count.

    ``weights`` maps each ``source`` to a ``weight``. A source's target is its weighted share of the
    mix, capped at ``max_copies`` times its size; any excess is redistributed to the other sources
    by weight. A document's expected copy count is target / source size. These counts form a running
    sum within each source, starting at a seeded random offset, and a document is sampled once for
    each integer its interval crosses. The sum is ordered by ascending document size, so a source
    misses its target by less than its longest document; ties are broken in a seeded order.

    Returns one row per input row with ``doc_id``, ``size`` (words split on ASCII whitespace),
    ``source_size``, ``target``, ``taken`` (words across all copies), ``copies``, ``source`` and
    ``doc_key``. Null is treated as a regular source. Sources without a positive weight contribute
    nothing, and multiple weights for one source are summed. Null or blank texts are never sampled.
    Ids may be null, duplicate rows are sampled individually, long texts are not truncated, other
    columns are ignored, and empty input gives empty output. The result does not depend on
    partitioning.
    """
    if share < 0 or max_copies < 1:
        raise ValueError("share must be at least 0 and max_copies at least 1")
    word_count = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0))
    size = word_count.cast("bigint").alias("size")
    sizes = documents.select(
        "doc_id", corpus.document_key("source"), _null_safe_source_key(), size
    )
    sizes = materialise(
        sizes.withColumn("row_id", monotonically_increasing_id()), "sizes"
    )
    source_targets = materialise(
        _compute_source_targets(sizes, weights, share, max_copies), "targets"
    )

    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0
    )
    df = join_groups(sizes, source_targets, ["origin"], ["row_id"])
    df = df.withColumn("expected", sampling_rate.cast(_COPIES_TYPE))
    order = ["size", ticket(col(KEY), seed, "mixing order"), "row_id"]
    df = with_exclusive_running_sums(df, order, within=["origin"], earlier="expected")
    start = col("earlier") + uniform(col("origin"), seed, "mixing offset").cast(
        _COPIES_TYPE
    )
    copies = (floor(start + col("expected")) - floor(start)).cast("int")
    return df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "origin.source",
        KEY,
    )


def mixed(documents: DataFrame, weights: DataFrame, **settings: float) -> DataFrame:
    """Replicate each document, with all its columns, according to ``build_mixing_plan``."""
    plan = build_mixing_plan(documents, weights, **settings)
    totals = plan.groupBy(KEY).agg(
        F.sum("copies").alias("copies"), count("*").alias("rows")
    )
    totals = materialise(totals.filter("copies > 0"), "copies")
    keyed = corpus.pack_documents(documents, "source")
    divides_evenly = col("copies") % col("rows") == 0
    # Rows with the same key split its copies. They only need an index when the split is uneven.
    sampled = corpus.join_documents(keyed, totals.filter(divides_evenly)).withColumn(
        "earlier", lit(0)
    )
    if not totals.filter(~divides_evenly).isEmpty():
        duplicates = _with_duplicate_index(
            corpus.join_documents(keyed, totals.filter(~divides_evenly))
        )
        sampled = sampled.unionByName(duplicates.select(sampled.columns))
    copies_per_row = expr("int((copies + earlier) DIV rows)")
    return corpus.unpack_documents(
        sampled.withColumn("copy", explode(array_repeat("rows", copies_per_row)))
    )


def cycled_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources in code point order, nulls last."""
    sources = materialise(documents.select("source").distinct(), "sources")
    ranked = with_row_numbers(sources, [col("source").asc_nulls_last()], "number")
    cycle_index = ((col("number") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit(list(map(float, cycle)))[cycle_index].alias("weight")
    )


def _with_duplicate_index(keyed: DataFrame) -> DataFrame:
    with_ids = keyed.withColumns(
        {"one": lit(1), "row_id": monotonically_increasing_id()}
    )
    order = [corpus.tie_breaker(), "row_id"]
    return with_exclusive_running_sums(
        materialise(with_ids, "repeats"), order, within=[KEY], earlier="one"
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source").alias("origin")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: ``min(cap, level * weight)``.

    Sources reach their caps in order of cap / weight. Assuming that all preceding sources are
    capped gives a lower bound on the shared level, and the greatest of these bounds is exact.
    """
    weight = (
        F.sum(col("weight").try_cast(_WEIGHT_TYPE)).cast(_WEIGHT_TYPE).alias("weight")
    )
    positive_weights = (
        weights.groupBy(_null_safe_source_key()).agg(weight).filter("weight > 0")
    )
    sources = sizes.groupBy("origin").agg(
        member_count(), F.sum("size").alias("source_size")
    )
    sources = sources.join(positive_weights, "origin", "left")
    sources = materialise(
        sources.withColumn("cap", col("source_size") * max_copies), "sources"
    )

    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    order = [col("cap") / col("weight").cast("double"), "origin"]
    running_totals = with_exclusive_running_sums(
        sources.dropna(subset="weight"), order, capped="cap", spent="weight"
    )
    remaining_weight = (lit(total_weight or 0) - col("spent")).cast("double")
    level = running_totals.agg(
        F.max((share * (total_words or 0) - col("capped")) / remaining_weight)
    ).first()[0]
    uncapped_target = coalesce(col("weight").cast("double"), lit(0.0)) * (level or 0.0)
    target = least(col("cap").cast("double"), uncapped_target)
    return sources.withColumn("target", target).drop("weight", "cap")
