"""Streaming inference on new joiner records with a saved attrition model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rosterlens.functions.bands import risk_level
from rosterlens.learning.model import AttritionModel
from rosterlens.schema import RAW_FEATURES, require_columns
from rosterlens.sources.store import CompactingTable
from rosterlens.streaming.runner import start_stream


class JoinerScoring:
    """Appends each joiner's risk to ``predictions``. The model is loaded once, never refitted."""

    def __init__(self, spark: SparkSession, output: str, model_path: str):
        self.output = output
        self.model = AttritionModel.load(spark, model_path)
        self.predictions = CompactingTable(spark, f"{output}/predictions")

    def start(self, joiners: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume scoring a stream of joiners."""
        required_columns = ("employee_id", *RAW_FEATURES)
        require_columns(joiners, required_columns, "scoring joiners")
        return start_stream(
            joiners.select(*required_columns), self.apply, self.output, interval
        )

    def apply(self, joiners: DataFrame, batch_label: str) -> None:
        """Score one micro-batch, unless its predictions have already been written."""
        if not self.predictions.was_written_by(batch_label):
            risk_level_col = risk_level(col("probability")).alias("risk_level")
            scored_df = self.model.score(joiners).select(
                "employee_id",
                "department",
                "engagement_score",
                "probability",
                risk_level_col,
            )
            self.predictions.add(scored_df, batch_label)
