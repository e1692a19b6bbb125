"""Full export of the standard reports as delimited text in the feed format."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.catalog import Catalog
from waxledger.operators.joins import union_by_name
from waxledger.operators.numbering import with_row_numbers
from waxledger.reports.suite import STANDARD_REPORTS, ReportParameters
from waxledger.runtime.session import map_in_parallel
from waxledger.sources.feed_files import FILE_ORDER_COLUMNS, read_records, write_feed


def export_reports(
    catalog: Catalog, parameters: ReportParameters, export_dir: str
) -> dict[str, list[str]]:
    """Write each report to a new subdirectory named after it and return the columns per report.

    Every file has a header row. Sorted reports keep their order when files are read in name order.
    """

    def write_report(name: str) -> list[str]:
        report_df = STANDARD_REPORTS[name](catalog, parameters)
        text_df = report_df.select(
            *[F.col(column).cast("string") for column in report_df.columns]
        )
        write_feed(text_df, f"{export_dir}/{name}")
        return report_df.columns

    report_columns = map_in_parallel(
        catalog.users.sparkSession, write_report, STANDARD_REPORTS
    )
    return dict(zip(STANDARD_REPORTS, report_columns))


def read_export(
    spark: SparkSession, export_dir: str, report_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read each exported record as ``fields``, with its ``report`` and per-report ``row_no``."""

    def read_report(name: str) -> DataFrame:
        return read_records(spark, f"{export_dir}/{name}", report_columns[name]).select(
            F.lit(name).alias("report"),
            F.array(*report_columns[name]).alias("fields"),
            *FILE_ORDER_COLUMNS,
        )

    records_df = union_by_name(map_in_parallel(spark, read_report, report_columns))
    numbered_df = with_row_numbers(
        records_df, FILE_ORDER_COLUMNS, "row_no", per=["report"]
    )
    return numbered_df.select("report", "row_no", "fields")
