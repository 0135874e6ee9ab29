"""Tests for swarm hyperparameter search, using a cross-validation stub with a known optimum."""

import pytest
from rosterlens.learning.families import FAMILIES

FOREST = FAMILIES["random_forest"]


def test_search_position_maps_to_scaled_integer_hyperparameters():
    settings = FOREST.scaled(0.5, 0.1).settings({"trees": 101.0, "depth": 2.0})
    assert (settings.trees, settings.depth) == (50, 1)
