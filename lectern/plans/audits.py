"""Ready-to-run integrity audits over a dataset folder (reporting date 2024-08-31)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.operators import integrity
from lectern.plans.folder import over_folder
from lectern.plans.reports import REPORT_DATE
from lectern.session import job_folder
from lectern.sources.storage import write_table
from lectern.sources.tables import Tables, table_path

check_types = over_folder(integrity.check_types)
check_not_null = over_folder(integrity.check_not_null)
check_enums = over_folder(integrity.check_enums)
check_non_blank = over_folder(integrity.check_non_blank)
check_email_format = over_folder(integrity.check_email_format)
check_ranges = over_folder(integrity.check_ranges, as_of=REPORT_DATE)
check_row_consistency = over_folder(integrity.check_row_consistency)
check_unique_keys = over_folder(integrity.check_unique_keys)
check_unique_email = over_folder(integrity.check_unique_email)
check_foreign_keys = over_folder(integrity.check_foreign_keys)
check_review_course = over_folder(integrity.check_review_course)
check_watch_time = over_folder(integrity.check_watch_time)


def validate_all(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the list of all violations as the table ``violacoes`` and return it."""
    folder = out or job_folder(spark, "validate_all")
    write_table(integrity.validate_all(Tables.read(spark, root), REPORT_DATE), folder, "violacoes")
    return spark.read.parquet(table_path(folder, "violacoes"))
