"""Tests that training on large datasets gives the same results with fewer copies on disk."""

import time
from contextlib import contextmanager
from unittest import mock

import numpy as np
import pytest

from rosterlens.jobs import training as jobs


def test_recipes_are_cross_validated_sequentially_for_large_tables(
    spark, staff, tmp_path, monkeypatch
):
    events = []

    @contextmanager
    def fake_cross_validation(*_):
        events.append("opened")
        time.sleep(0.2)
        yield mock.Mock(results=lambda _: [mock.Mock(f1=0.5)])
        events.append("closed")

    monkeypatch.setattr(jobs, "LARGE_ROWS", 0)
    monkeypatch.setattr(jobs, "CrossValidation", fake_cross_validation)
    assert jobs.select_recipe(spark, staff, tmp_path).count() == 4
    assert events == ["opened", "closed"] * 4
