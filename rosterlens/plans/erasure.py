"""Query that populates every store holding personal data, then applies the erasure requests."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rosterlens.jobs.attrition import attrition_store, publish_attrition, risk_list_rows
from rosterlens.jobs.directory import refresh_directory
from rosterlens.jobs.erasure import PURGED_STORES, purge_erased
from rosterlens.jobs.performance import (
    performance_rows,
    performance_store,
    publish_performance,
)
from rosterlens.plans import sql_parts as sql
from rosterlens.plans.performance import PERFORMANCE_REPORT_SQL
from rosterlens.plans.periods import PERFORMANCE_PERIOD, REPORT_MONTH
from rosterlens.plans.risk import TOP_RISK_BY_DEPARTMENT_SQL
from rosterlens.session import new_work_dir, run_concurrently
from rosterlens.sources.store import Table
from rosterlens.sources.tables import read_table


def employee_erasure_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee records left in each of four stores after purging erased employees."""
    employees = read_table(spark, data_dir, "employees")
    scores = read_table(spark, data_dir, "outside_scores")
    paths = {store: new_work_dir(spark, store) for store in PURGED_STORES}
    run_concurrently(
        spark,
        lambda: Table(spark, paths["employees"]).replace(employees),
        lambda: refresh_directory(spark, employees, paths["directory"]),
        lambda: publish_performance(
            spark, employees, paths["performance"], PERFORMANCE_PERIOD
        ),
        lambda: publish_attrition(
            spark, employees, scores, paths["attrition"], REPORT_MONTH
        ),
    )
    purge_erased(spark, read_table(spark, data_dir, "employee_updates"), paths)

    null_rank = lit(None).cast("int")
    store_dfs = {
        "employees": Table(spark, paths["employees"])
        .read()
        .withColumn("rank", null_rank),
        "directory": Table(spark, paths["directory"])
        .read()
        .withColumn("rank", null_rank),
        "performance": performance_rows(
            performance_store(spark, paths["performance"]).read()
        ),
        "attrition": risk_list_rows(attrition_store(spark, paths["attrition"]).read()),
    }
    output_cols = ("employee_id", "full_name", "department", "rank")
    tagged_dfs = [
        df.select(lit(store).alias("store"), *output_cols)
        for store, df in store_dfs.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


EMPLOYEE_ERASURE_PURGE_SQL = f"""
SELECT store, employee_id, full_name, department, rank
FROM (
    SELECT unnest(['employees', 'directory']) AS store, employee_id, full_name, department
    FROM employees
    UNION ALL BY NAME SELECT 'performance' AS store, * FROM ({PERFORMANCE_REPORT_SQL})
    UNION ALL BY NAME SELECT 'attrition' AS store, * FROM ({TOP_RISK_BY_DEPARTMENT_SQL})
)
WHERE employee_id IN (SELECT employee_id FROM ({sql.CORRECTED_EMPLOYEES}))
"""
