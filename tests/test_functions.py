import math
import re
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col

from rosterlens.functions import arithmetic, bands, csv_text, draws, months
from rosterlens.session import create_literal_df
from tests.builders import EDGE_CASE_MONTHS


@pytest.fixture
def evaluate(spark):
    def apply(function, values, data_type):
        df = create_literal_df(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(function(col("x"))).collect()]

    return apply


def test_parse_month_accepts_only_valid_formats(evaluate):
    texts = [*EDGE_CASE_MONTHS, None, "0001-01", "9999-12"]
    parsed = evaluate(
        lambda text: months.format_month(months.parse_month(text)), texts, "string"
    )
    assert {text: month for text, month in zip(texts, parsed) if month} == {
        "2021-3": "2021-03",
        "2027-02": "2027-02",
        "0001-01": "0001-01",
        "9999-12": "9999-12",
    }


@pytest.mark.parametrize(
    "first, last", [("2025-13", "2026-01"), ("2025-02", "2025-01")]
)
def test_month_range_rejects_invalid_arguments(first, last):
    with pytest.raises(ValueError, match=first):
        months.month_range(first, last)


def test_rounding_is_half_even_in_double_precision(evaluate):
    values = [0.125, 0.135, 1.005, 2.675, -0.125, -0.001, 1e15 + 0.5]
    actual = evaluate(arithmetic.rounded, values, "double")
    assert actual == np.round(values, 2).tolist()
    assert math.copysign(1, actual[5]) == 1


def test_probability_bins_include_lower_edge(evaluate):
    edges = [step / 100 for step in range(1, 100)]
    values = [*edges, *(math.nextafter(edge, 0) for edge in edges), 0.0, 1.0]
    bins = evaluate(
        lambda value: arithmetic.probability_bin(value, 100), values, "double"
    )
    assert bins == [*range(1, 100), *range(99), 0, 99]


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            bands.age_band,
            {17: "18-25", 25: "18-25", 26: "26-35", 55: "46-55", None: "56+"},
        ),
        (
            bands.tenure_band,
            {0: "<1", 1: "1-3", 3: "3-5", 5: "5-10", 10: "10+", None: "10+"},
        ),
        (
            bands.performance_tier,
            {
                85: "Exceptional",
                84.99: "High Performer",
                40: "Needs Improvement",
                None: "Critical",
            },
        ),
        (bands.risk_level, {0: None, 0.3: "Low", 0.6: "Medium", 1: "High"}),
        (bands.predicted_attrition, {0.5: "No", 0.51: "Yes"}),
    ],
)
def test_band_boundaries(evaluate, function, expected):
    assert evaluate(function, expected, "double") == list(expected.values())


def test_split_fields_enforces_quoting_and_handles_long_fields(evaluate):
    long_field = 'x,"' * 50_000
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""","",c\\': ["a,b", 'say "hi"', "", "c\\"],
        '"two\nlines",': ["two\nlines", ""],
        '"' + long_field.replace('"', '""') + '"': [long_field],
        'a"b,c': None,
        '"a"b,c': None,
        '"open,c': None,
    }
    assert evaluate(csv_text.split_fields, expected, "string") == list(
        expected.values()
    )


def test_doubles_round_trip_without_scientific_notation(evaluate):
    values = [
        0.0,
        12.5,
        1e7,
        -1.2345678912345e13,
        3e-4,
        1 / 3e9,
        5e-324,
        1.7976931348623157e308,
    ]
    texts = evaluate(csv_text.plain_decimal, values, "double")
    assert [float(text) for text in texts] == values
    assert all(re.fullmatch(csv_text.DECIMAL, text) for text in texts)


def test_draws_are_uniform_and_uncorrelated_across_salts_and_seeds(spark):
    key = col("id")
    sample_df = spark.range(20_000).select(
        draws.uniform(key, 1, "a"),
        draws.uniform(key, 1, "b"),
        draws.uniform(key, 2, "a"),
    )
    baseline, other_salt, other_seed = zip(*sample_df.collect())
    assert 0 <= min(baseline) and max(baseline) < 1
    assert statistics.fmean(baseline) == pytest.approx(0.5, abs=0.01)
    assert abs(statistics.correlation(baseline, other_salt)) < 0.03
    assert abs(statistics.correlation(baseline, other_seed)) < 0.03
