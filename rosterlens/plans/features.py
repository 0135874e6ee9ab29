"""Feature engineering queries. Fitted transformers are saved and reloaded before being applied."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from rosterlens.learning import encoding, features
from rosterlens.learning.drift import feature_drift
from rosterlens.learning.encoding import CategoryStats, FrequencyEncoder, OneHotEncoder
from rosterlens.learning.preparation import FeaturePreprocessor
from rosterlens.learning.scaling import NumericScaler
from rosterlens.plans import sql_parts as sql
from rosterlens.schema import NUMERIC_FEATURES, RAW_FEATURES, TEXT_FEATURES
from rosterlens.session import new_work_dir
from rosterlens.sources.tables import read_table

Fitted = TypeVar(
    "Fitted", NumericScaler, FrequencyEncoder, OneHotEncoder, FeaturePreprocessor
)


def _save_and_reload(spark: SparkSession, transformer: Fitted) -> Fitted:
    path = new_work_dir(spark, "preparation")
    transformer.save(spark, path)
    return type(transformer).load(spark, path)


def _unpivot_text_sql(table: str) -> str:
    return f"""SELECT employee_id, unnest({list(TEXT_FEATURES)}) AS feature,
        unnest([{", ".join(TEXT_FEATURES)}]) AS category FROM {table}"""


def _unpivot_numeric_sql(table: str) -> str:
    return f"""SELECT employee_id, unnest({list(NUMERIC_FEATURES)}) AS feature,
        unnest([{", ".join(map(sql.usable, NUMERIC_FEATURES))}]) AS x FROM {table}"""


def _zero_filled_sql(name: str) -> str:
    if name in TEXT_FEATURES:
        return name
    return f"CASE WHEN isfinite({name}::DOUBLE) THEN {name} ELSE 0 END AS {name}"


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw features, three ratios and the label, zero-filling null and non-finite numbers."""
    return features.training_features(read_table(spark, data_dir, "employees"))


TRAINING_FEATURES_SQL = f"""
SELECT employee_id, {", ".join(map(_zero_filled_sql, (*RAW_FEATURES, *features.RATIOS)))},
    {sql.LABEL} AS label
FROM (
    SELECT *, years_in_current_role / if(years_at_company = 0, 1, years_at_company) AS tenure_ratio,
        if(overtime_done = 'Yes', avg_hours_worked_per_month / 160, 0) AS overwork_index,
        base_pay / if(work_experience_years = 0, 1, work_experience_years) AS pay_per_experience
    FROM employees
)
"""


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engineered features used for serving, including manager span of control."""
    return features.serving_features(read_table(spark, data_dir, "employees"))


SERVING_FEATURES_SQL = f"""
SELECT employee_id, years_in_current_role / nullif(years_at_company + 1e0, 0) AS tenure_ratio,
    {sql.usable("base_pay")} / nullif(work_experience_years + 1e0, 0) AS pay_per_experience,
    {sql.usable("avg_hours_worked_per_month")} / 160 AS overwork_index,
    nullif(count(manager_id) OVER (PARTITION BY manager_id), 0) AS manager_span
FROM employees
"""


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's encoding, based on its data type and cardinality."""
    return encoding.column_roles(read_table(spark, data_dir, "employees"))


COLUMN_ROLES_SQL = f"""
SELECT feature, if(distinct_values > 20, 'frequency', 'one_hot') AS encoding, distinct_values
FROM (
    SELECT unnest({list(TEXT_FEATURES)}) AS feature,
        unnest([{", ".join(f"count(DISTINCT {name})" for name in TEXT_FEATURES)}])
            AS distinct_values
    FROM employees
)
UNION ALL SELECT unnest({list(NUMERIC_FEATURES)}), 'numeric', NULL
"""


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode new joiners' high-cardinality text features, fitting on employees."""
    encoder = FrequencyEncoder.fit(
        CategoryStats.take(read_table(spark, data_dir, "employees"))
    )
    return _save_and_reload(spark, encoder).explain(
        read_table(spark, data_dir, "new_joiners")
    )


FREQUENCY_ENCODE_SQL = f"""
WITH shares AS (
    SELECT feature, category, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
    FROM ({_unpivot_text_sql("employees")}) WHERE category IS NOT NULL GROUP BY feature, category
)
SELECT employee_id, feature, category, coalesce(share, 0) AS frequency
FROM ({_unpivot_text_sql("new_joiners")}) LEFT JOIN shares USING (feature, category)
WHERE feature IN (SELECT feature FROM ({COLUMN_ROLES_SQL}) WHERE encoding = 'frequency')
"""


def impute_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise new joiners' numeric features, fitting on employees."""
    scaler = NumericScaler.fit(
        read_table(spark, data_dir, "employees"), NUMERIC_FEATURES
    )
    return _save_and_reload(spark, scaler).explain(
        read_table(spark, data_dir, "new_joiners")
    )


IMPUTE_AND_SCALE_SQL = f"""
WITH fitted AS ({_unpivot_numeric_sql("employees")}), medians AS (
    SELECT feature, coalesce(median(x), 0) AS middle FROM fitted GROUP BY feature
), scales AS (
    SELECT feature, middle, favg(coalesce(x, middle)) AS mean,
        if(min(x) < max(x), stddev_pop(coalesce(x, middle)), NULL) AS deviation
    FROM fitted JOIN medians USING (feature) GROUP BY feature, middle
)
SELECT employee_id, feature, x IS NULL AS was_missing, coalesce(x, middle, 0) AS filled_value,
    coalesce((filled_value - mean) / deviation, 0) AS scaled_value
FROM ({_unpivot_numeric_sql("new_joiners")}) LEFT JOIN scales USING (feature)
"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode new joiners' low-cardinality text features, fitting on employees."""
    encoder = OneHotEncoder.fit(
        CategoryStats.take(read_table(spark, data_dir, "employees"))
    )
    return _save_and_reload(spark, encoder).explain(
        read_table(spark, data_dir, "new_joiners")
    )


ONE_HOT_ENCODE_SQL = f"""
WITH known AS (
    SELECT feature, list_sort(list(DISTINCT coalesce(category, '__MISSING__'))) AS slots
    FROM ({_unpivot_text_sql("employees")}) GROUP BY feature
)
SELECT employee_id, feature,
    if(list_contains(slots, own), feature || '_' || own, NULL) AS slot_name,
    list_transform(coalesce(slots, []), lambda slot: (slot = own)::INT) AS indicators
FROM (SELECT *, coalesce(category, '__MISSING__') AS own FROM ({_unpivot_text_sql("new_joiners")}))
LEFT JOIN known USING (feature)
WHERE feature IN (SELECT feature FROM ({COLUMN_ROLES_SQL}) WHERE encoding = 'one_hot')
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors for new joiners using the full preprocessor fitted on employees."""
    preprocessor = FeaturePreprocessor.fit(read_table(spark, data_dir, "employees"))
    joiners = read_table(spark, data_dir, "new_joiners")
    return (
        _save_and_reload(spark, preprocessor)
        .transform(joiners)
        .select("employee_id", "features")
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between employees and new joiners."""
    employees = read_table(spark, data_dir, "employees")
    return feature_drift(employees, read_table(spark, data_dir, "new_joiners"))


FEATURE_DRIFT_REPORT_SQL = f"""
WITH cells AS (
    SELECT *, true AS known FROM ({_unpivot_numeric_sql("employees")})
    UNION ALL BY NAME SELECT *, true AS known FROM ({_unpivot_text_sql("employees")})
    UNION ALL BY NAME SELECT *, false AS known FROM ({_unpivot_numeric_sql("new_joiners")})
    UNION ALL BY NAME SELECT *, false AS known FROM ({_unpivot_text_sql("new_joiners")})
), missing AS (
    SELECT feature,
        avg((x IS NULL AND category IS NULL)::INT) FILTER (known) AS employees_missing_share,
        avg((x IS NULL AND category IS NULL)::INT) FILTER (NOT known) AS joiners_missing_share
    FROM cells GROUP BY feature
), counts AS (
    SELECT feature, x, category, count(*) FILTER (known) AS e, count(*) FILTER (NOT known) AS j
    FROM cells WHERE x IS NOT NULL OR category IS NOT NULL GROUP BY feature, x, category
), shares AS (
    SELECT feature, j, sum(e) OVER whole AS all_e, sum(j) OVER whole AS all_j,
        sum(e) OVER up_to / all_e - sum(j) OVER up_to / all_j AS gap,
        coalesce(x NOT BETWEEN min(x) FILTER (e > 0) OVER whole
            AND max(x) FILTER (e > 0) OVER whole, e = 0) AS unseen
    FROM counts
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature, category ORDER BY x)
), compared AS (
    SELECT feature, sum(j * unseen::INT) / sum(j) AS unseen_share, max(abs(gap)) AS distance
    FROM shares WHERE all_e > 0 AND all_j > 0 GROUP BY feature
)
SELECT * FROM (SELECT unnest({list(RAW_FEATURES)}) AS feature)
LEFT JOIN missing USING (feature) LEFT JOIN compared USING (feature)
"""
