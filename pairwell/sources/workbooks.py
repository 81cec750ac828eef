"""Parse invoice lines from XLSX workbooks. Tasks extract the raw cell values, and Spark expressions cast them."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, get, isnotnull, isnull, when

from pairwell.functions.missing import nan_to_null
from pairwell.functions.times import from_day_serial
from pairwell.sources.xlsx import SkippedWorkbookError, read_sheet
from pairwell.tasks import compute_partition_count

FILES_PER_TASK = 500

# Worksheet names for the two trading years (current year last), and their column headers.
SHEETS = ("Year 2009-2010", "Year 2010-2011")
DEFAULT_SHEET = SHEETS[-1]
HEADERS = (
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "CustomerID",
    "Country",
)

RAW_ROW_SCHEMA = "file_name string, row_no bigint, texts array<string>, numbers array<string>, reason string"
RAW_ROW_TYPE = pa.struct(
    {
        "file_name": pa.string(),
        "row_no": pa.int64(),
        "texts": pa.list_(pa.string()),
        "numbers": pa.list_(pa.string()),
        "reason": pa.string(),
    }
)


def parse_workbooks(files: DataFrame, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Return one row per non-empty row of ``sheet``, and one row with a ``reason`` per skipped file.

    Workbooks are compressed and not splittable, but the format limits a sheet to 2^20 rows.
    """
    n_partitions = compute_partition_count(
        files.sparkSession, files.count(), FILES_PER_TASK
    )
    repartitioned_files = files.select("file_name", "xlsx_bytes").repartition(
        n_partitions, "file_name"
    )
    return repartitioned_files.mapInArrow(
        partial(_parse_workbook_batches, sheet), RAW_ROW_SCHEMA
    ).select(
        "file_name",
        "row_no",
        _parse_text("Invoice").alias("invoice"),
        _parse_text("StockCode").alias("stock_code"),
        _parse_text("Description").alias("description"),
        _parse_integer("Quantity").try_cast("long").alias("quantity"),
        from_day_serial(_parse_double("InvoiceDate")).alias("invoice_date"),
        _parse_double("Price").alias("price"),
        _parse_integer("CustomerID").try_cast("long").alias("customer_id"),
        _parse_text("Country").alias("country"),
        "reason",
    )


def workbook_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed invoice lines, with their file name and row number."""
    return parsed.where(isnull("reason")).drop("reason")


def skipped_workbooks(parsed: DataFrame) -> DataFrame:
    """Return the files that are empty, corrupt, or missing the sheet or a required column."""
    return parsed.where(isnotnull("reason")).select("file_name", "reason")


def _parse_workbook_batches(
    sheet: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_name, content in zip(
            batch["file_name"].to_pylist(), batch["xlsx_bytes"]
        ):
            try:
                sheet_rows = read_sheet(content.as_py(), sheet, HEADERS)
                rows = [
                    (file_name, row_no, *zip(*cells), None)
                    for row_no, cells in sheet_rows
                ]
            except SkippedWorkbookError as error:
                rows = [(file_name, None, None, None, str(error))]
            if rows:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, RAW_ROW_TYPE))


def _get_raw_number(header: str) -> Column:
    return get("numbers", HEADERS.index(header))


def _parse_double(header: str) -> Column:
    return nan_to_null(_get_raw_number(header).try_cast("double"))


def _parse_integer(header: str) -> Column:
    return when(
        _parse_double(header) % 1 == 0,
        _get_raw_number(header).try_cast("decimal(38, 0)"),
    )


def _parse_text(header: str) -> Column:
    """Parse a cell as a string. All-digit codes are stored as numbers and must become ``40575``, not ``40575.0``."""
    text = get("texts", HEADERS.index(header))
    return coalesce(
        text, _parse_integer(header).cast("string"), _get_raw_number(header)
    )
