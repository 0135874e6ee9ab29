"""Pipeline that turns raw documents into a sharded training dataset.

Each stage consumes the full output of the previous one. That output is written to the session's
shared directory and read back, so no stage depends on the executors of an earlier one. All stages
preserve the input columns, including extra ones, and return empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from rosterlens.llm.decontamination import decontaminate
from rosterlens.llm.mixing import cycled_weights, mixed
from rosterlens.llm.near_dedup import remove_near_duplicates
from rosterlens.llm.quality_rules import filter_by_quality
from rosterlens.llm.queries import SHARDS, SOURCE_WEIGHTS, read_corpus_table
from rosterlens.llm.sharding import assign_shards
from rosterlens.llm.tables import materialise_with_cleanup


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a blocklisted source.

    Null and empty texts fail the rules. A null source is never blocked, and duplicate rows are
    kept or dropped together. Long texts are evaluated without truncation.
    """
    return filter_by_quality(docs, host="source")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (similarity threshold 0.8).

    Duplicate rows also form a cluster. Null ids sort last, and texts without words are not matched.
    Ties on the smallest id are broken by hash. Long texts are compared without truncation.
    """
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table.

    Null and empty texts are kept, duplicates are treated alike, and long texts are not truncated.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that word counts match the source weights.

    The null source sorts last, texts without words are excluded, and duplicates count separately.
    Long texts are never truncated. Texts of equal length are sampled in a seeded order.
    """
    return mixed(docs, cycled_weights(docs, SOURCE_WEIGHTS))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns, assigning each row its own slot.

    This includes duplicate rows and rows with a null id or null, empty or very long text.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", drop_junk),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training dataset from the ``documents`` table in ``sf_dir``.

    Once a stage's output is materialised, its input and intermediate tables are deleted.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_corpus_table(spark, sf_dir)
        name, stage = STAGES[num_stages - 1]
        return materialise_with_cleanup(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))
