"""Catalog tables bucketed by ``employee_id`` for shuffle-free joins.

Every risk list and quality metric joins employees to their scores on this key. When both tables
have the same number of buckets, the shuffle happens only once, at write time.
"""

from pyspark.sql import DataFrame

from rosterlens.sources import files


def save_bucketed(df: DataFrame, table_name: str, path: str, num_buckets: int) -> None:
    """Create a catalog table at ``path``, bucketed by ``employee_id`` with one file per bucket.

    Fails without overwriting anything if the table or path already exists.
    """
    if files.exists(df.sparkSession, path):
        raise FileExistsError(
            f"{path} exists already; a bucketed table needs a new folder"
        )
    writer = df.repartition(num_buckets, "employee_id").write.bucketBy(
        num_buckets, "employee_id"
    )
    writer.sortBy("employee_id").saveAsTable(table_name, format="parquet", path=path)
