"""Tests for feature preprocessing and classifiers as MLlib pipeline stages."""

import json
from dataclasses import replace

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorSlicer

from rosterlens.learning.families import FAMILIES
from rosterlens.learning.features import with_label
from rosterlens.learning.preparation import Recipe
from rosterlens.learning.stages import AttritionClassifier, FeaturePreparer, as_pipeline
from rosterlens.learning.training import TrainingSet
from rosterlens.sources.tables import read_table
from tests.comparison import assert_same_rows

SCORE_COLUMNS = ["employee_id", "probability"]


@pytest.mark.parametrize(
    "family, overrides",
    [
        ("logistic", {"balancing": "weights"}),
        ("balanced_forest", {"trees": 5, "depth": 4}),
    ],
)
def test_loaded_pipeline_scores_match_model_scores(
    spark, staff, awkward_dir, tmp_path, family, overrides
):
    hyperparams = replace(FAMILIES[family].defaults, **overrides)
    model = TrainingSet.of(with_label(staff), 7, Recipe("zero")).fit(hyperparams)
    classifier = AttritionClassifier(
        family=family, overrides=json.dumps(overrides), seed=7
    )
    Pipeline(stages=[FeaturePreparer(fill="zero"), classifier]).save(
        f"{tmp_path}/unfitted"
    )
    Pipeline.load(f"{tmp_path}/unfitted").fit(staff).save(f"{tmp_path}/fitted")

    joiners_df = read_table(spark, awkward_dir, "new_joiners")
    for pipeline in (PipelineModel.load(f"{tmp_path}/fitted"), as_pipeline(model)):
        assert_same_rows(
            pipeline.transform(joiners_df)[SCORE_COLUMNS],
            model.score(joiners_df)[SCORE_COLUMNS],
        )


def test_mllib_stages_can_select_features_by_name(staff):
    slicer = VectorSlicer(
        inputCol="features", outputCol="chosen", names=["overtime_done_Yes"]
    )
    result_df = Pipeline(stages=[FeaturePreparer(), slicer]).fit(staff).transform(staff)
    for overtime, sliced_vector in result_df["overtime_done", "chosen"].collect():
        assert list(sliced_vector) == [overtime == "Yes"]
