"""Write rendered pages to files for a downstream publisher."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    regexp_extract,
    sort_array,
    struct,
    to_json,
)

from heatboard.sources.files import list_files
from heatboard.sources.store import VersionedOutput, Table

SHEET_PATH_PATTERN = r"/universe_id=(-?\d+)/sheet_no=(\d+)/[^/]+$"


def write_pages(
    pages: DataFrame, output: VersionedOutput, keep_others: bool = False
) -> None:
    """Commit one `.htm` file per `universe_id=<id>/sheet_no=<n>` partition.

    Overwrites `output` unless `keep_others` is set, in which case the pages are appended.
    """
    sheets = pages.select("universe_id", "sheet_no", "html")
    # Unquoted single-column CSV is plain text, and only the CSV writer allows a custom extension.
    writer = sheets.write.partitionBy("universe_id", "sheet_no").options(
        extension="htm", quote="", escape="", sep="\x01"
    )
    output.commit(writer.csv, None, "delta" if keep_others else "full")


def queue_pages(pages: DataFrame, out_dir: str) -> DataFrame:
    """Append the sheets to `pages` and add one `outbox` row per new report, listing its files.

    Returns each sheet's `file_name` (a full path) and a JSON `post_body` containing its HTML.
    """
    spark = pages.sparkSession
    sheet_key = ["universe_id", "sheet_no"]
    output = VersionedOutput(spark, f"{out_dir}/pages")
    write_pages(pages, output, keep_others=True)
    page_files = pages.join(_list_latest_files(output), sheet_key)
    file_names = sort_array(collect_list(struct("sheet_no", "file_name")))["file_name"]
    reports = page_files.groupBy("universe_id", "page_id", "report_date").agg(
        file_names.alias("file_names")
    )
    Table(spark, f"{out_dir}/outbox", reports.schema).append_new(
        reports, ["universe_id", "report_date"]
    )
    post_body = to_json(struct(col("html").alias("content")))
    return page_files.select(*sheet_key, "file_name", post_body.alias("post_body"))


def _list_latest_files(output: VersionedOutput) -> DataFrame:
    return list_files(output.spark, output.commits()[-1].path).select(
        regexp_extract("path", SHEET_PATH_PATTERN, 1).cast("long").alias("universe_id"),
        regexp_extract("path", SHEET_PATH_PATTERN, 2).cast("int").alias("sheet_no"),
        col("path").alias("file_name"),
    )
