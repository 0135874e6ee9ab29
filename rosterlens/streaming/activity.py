"""Monitor the update stream by day and department."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from rosterlens.functions.months import is_month
from rosterlens.sources.store import Table
from rosterlens.streaming.runner import start_stream

_DAY_MICROS = 24 * 60 * 60 * 1_000_000
LATE_AFTER_MICROS = _DAY_MICROS


class UpdateActivity:
    """Maintains the ``counts`` of updates, deletions, records with a termination and late arrivals.

    Seen IDs and running counts are held in Structured Streaming state. Each update is counted
    exactly once, however late it or its duplicates arrive, so no watermark can bound that state.
    The RocksDB state store, which ``get_session`` configures, keeps it on disk.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.counts = Table(spark, f"{output}/counts")

    def start(self, updates: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query that counts ``updates``."""
        counts = aggregate_daily_activity(updates)
        return start_stream(
            counts, self._publish, self.output, interval, output_mode="complete"
        )

    def _publish(self, counts: DataFrame, label: str) -> None:
        """Overwrite the counts. This is idempotent and cheap, at one row per day and department."""
        self.counts.replace(counts, label)


def aggregate_daily_activity(updates: DataFrame) -> DataFrame:
    """Count deduplicated updates by day and department, for a batch or streaming DataFrame."""
    deduplicated = extract_update_facts(updates).dropDuplicates(["update_id"])
    return deduplicated.groupBy("change_date", "department").agg(
        count("*").alias("updates"),
        count_if("is_deleted").alias("erasures"),
        count_if("has_exit").alias("with_exit"),
        count_if("is_late").alias("late_updates"),
    )


def extract_update_facts(updates: DataFrame) -> DataFrame:
    """Derive each update's grouping keys and flags. Dates are UTC in any session time zone."""
    changed_micros = unix_micros("changed_at")
    received_micros = unix_micros("received_at")
    epoch_day = (changed_micros - pmod(changed_micros, lit(_DAY_MICROS))) / _DAY_MICROS
    return updates.select(
        "update_id",
        date_from_unix_date(epoch_day.cast("int")).alias("change_date"),
        "department",
        "is_deleted",
        (~col("is_deleted") & is_month(col("termination_month_year"))).alias(
            "has_exit"
        ),
        (received_micros - changed_micros > LATE_AFTER_MICROS).alias("is_late"),
    )
