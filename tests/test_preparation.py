import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from rosterlens.learning.preparation import FeaturePreprocessor, Recipe
from rosterlens.plans.features import assemble_features
from rosterlens.schema import NUMERIC_FEATURES, TEXT_FEATURES, MissingColumnsError
from rosterlens.sources.tables import read_table
from tests.builders import employee, make_df
from tests.comparison import run_sql


def prepare_with_pandas(data_dir):
    """Return the new joiners' expected features, one column per slot, indexed by employee ID."""
    train_pdf, joiners_pdf = (
        run_sql(data_dir, f"FROM {name}")
        .to_pandas()
        .set_index("employee_id")
        .sort_index()
        for name in ("employees", "new_joiners")
    )
    high_cardinality_cols = [
        name for name in TEXT_FEATURES if train_pdf[name].nunique() > 20
    ]

    def build_numeric(pdf):
        workload = pdf.avg_hours_worked_per_month / 160
        features = pdf[list(NUMERIC_FEATURES)].assign(
            tenure_ratio=pdf.years_in_current_role / pdf.years_at_company.replace(0, 1),
            overwork_index=workload.where(pdf.overtime_done == "Yes", 0),
            pay_per_experience=pdf.base_pay / pdf.work_experience_years.replace(0, 1),
        )
        for name in high_cardinality_cols:
            frequencies = train_pdf[name].value_counts() / train_pdf[name].count()
            features[f"{name}_freq"] = [
                frequencies.get(value, 0.0) for value in pdf[name]
            ]
        return features.where(np.isfinite(features))

    medians = build_numeric(train_pdf).median()
    imputed = build_numeric(train_pdf).fillna(medians)
    scaled = (
        build_numeric(joiners_pdf).fillna(medians) - imputed.mean()
    ) / imputed.std(ddof=0)
    one_hot = {
        f"{name}_{category}": joiners_pdf[name].fillna("__MISSING__") == category
        for name in TEXT_FEATURES
        if name not in high_cardinality_cols
        for category in sorted(set(train_pdf[name].fillna("__MISSING__")))
    }
    return scaled.join(pd.DataFrame(one_hot).astype(float))


def assert_vectors(features_df, expected):
    ids, vectors = zip(*sorted(features_df.select("employee_id", "features").collect()))
    assert list(ids) == list(expected.index)
    np.testing.assert_allclose(vectors, expected, rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_vectors_match_pandas_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    features_df = assemble_features(spark, data_dir)
    expected = prepare_with_pandas(data_dir)
    assert_vectors(features_df, expected)
    assert features_df.schema["features"].metadata == {
        "slot_names": list(expected.columns)
    }


def test_slot_names_and_vectors_match_without_broadcasting_frequencies(
    spark, awkward_dir, nothing_fits_in_memory
):
    preprocessor = FeaturePreprocessor.fit(read_table(spark, awkward_dir, "employees"))
    expected = prepare_with_pandas(awkward_dir)
    assert preprocessor.slot_names() == list(expected.columns)
    assert_vectors(
        preprocessor.transform(read_table(spark, awkward_dir, "new_joiners")), expected
    )


def test_constant_and_null_columns_and_unseen_categories_encode_as_zero(spark):
    constant_df = make_df(
        spark, [employee(n, base_pay=0.1, age=None) for n in range(7)]
    )
    new_joiner = employee(9, base_pay=5.0, **dict.fromkeys(TEXT_FEATURES, "new"))
    for train_df, num_features in [(constant_df, 29), (constant_df.limit(0), 20)]:
        features_df = FeaturePreprocessor.fit(train_df).transform(
            make_df(spark, [new_joiner])
        )
        assert features_df.first().features == [0.0] * num_features


def test_all_text_features_can_be_high_cardinality(spark):
    df = make_df(
        spark, [employee(n, **dict.fromkeys(TEXT_FEATURES, f"v{n}")) for n in range(21)]
    )
    assert FeaturePreprocessor.fit(df).transform(df).first().features == [0.0] * 29


def test_save_and_load_preserves_formulas(spark, tmp_path):
    df = make_df(spark, [employee(1)])
    FeaturePreprocessor.fit(df, Recipe(formulas="serving")).save(spark, str(tmp_path))
    preprocessor = FeaturePreprocessor.load(spark, str(tmp_path))
    assert preprocessor.transform(df).first().pay_per_experience == 90
    with pytest.raises(MissingColumnsError, match="base_pay"):
        preprocessor.transform(df.drop("base_pay"))


def test_imputation_supports_median_and_zero(spark):
    df = make_df(
        spark, [employee(1, age=20), employee(2, age=40), employee(3, age=None)]
    )
    fitted = {
        fill: FeaturePreprocessor.fit(df, Recipe(fill)) for fill in ("median", "zero")
    }
    assert fitted["median"].scaler.scales["age"][:2] == pytest.approx((30, 30))
    assert fitted["zero"].scaler.scales["age"] == pytest.approx(
        (0, 20, (800 / 3) ** 0.5)
    )
    with pytest.raises(ValueError, match="mean"):
        Recipe(fill="mean")


def test_fit_each_matches_separate_fits_excluding_held_out_fold(spark, awkward_dir):
    fold = pmod(F.hash("employee_id"), lit(3))
    df = read_table(spark, awkward_dir, "employees").withColumn("fold", fold)
    for held_out, actual in enumerate(
        FeaturePreprocessor.fit_each(df, Recipe(), folds=3)
    ):
        expected = FeaturePreprocessor.fit(df.where(fold != held_out))
        assert actual.slot_names() == expected.slot_names()
        assert actual.frequencies.scales == expected.frequencies.scales
        for name, scale in expected.scaler.scales.items():
            assert actual.scaler.scales[name] == pytest.approx(scale, rel=1e-12)


def test_vector_assembly_skips_whole_stage_codegen(spark, staff, capsys, configure):
    configure("spark.sql.adaptive.enabled", "false")
    FeaturePreprocessor.fit(staff).transform(staff).select("features").explain()
    assert capsys.readouterr().out.splitlines()[1].startswith("Project")
