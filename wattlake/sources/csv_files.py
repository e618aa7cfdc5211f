"""Spark reader and writer settings for UTF-8 CSV with a header row and RFC 4180 quoting."""

from pyspark.sql import DataFrame, DataFrameWriter

# By default, Spark escapes quotes with backslashes and trims values on write.
DIALECT = {
    "header": True,
    "sep": ",",
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer whose output round-trips, except that empty strings become null."""
    # Quote single-column output: a null would otherwise be an empty line, which readers skip.
    return df.write.format("csv").options(**DIALECT, quoteAll=len(df.columns) == 1)
