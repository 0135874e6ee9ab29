"""Tests for scheduling, reuse and caching of model fits during cross-validation."""

from dataclasses import replace

import numpy as np
import pytest

from rosterlens.jobs import training
from rosterlens.learning.families import FAMILIES
from rosterlens.learning.training import ClassTooSmallError, TrainingSet
from tests.builders import employee, make_df

SMALL_FOREST = FAMILIES["balanced_forest"].scaled(0.03, 0.2)


def test_estimated_cost_is_lowest_for_logistic_and_highest_for_slow_boosting():
    by_cost = sorted(FAMILIES, key=lambda name: FAMILIES[name].defaults.cost())
    assert (by_cost[0], by_cost[-1]) == ("logistic", "boosted_slow")


def test_tuning_raises_when_a_class_is_too_small(spark, tmp_path):
    employees_df = make_df(
        spark, [employee(0, attrition="Yes"), *map(employee, range(1, 11))]
    )
    with pytest.raises(ClassTooSmallError, match="leaver"):
        training.tune_families(spark, employees_df, tmp_path, [FAMILIES["logistic"]])
