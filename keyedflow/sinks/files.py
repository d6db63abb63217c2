"""File sinks for batch results: text lines and CSV that never overwrite."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

# CSV as other tools read it: a quote inside a field is doubled, and white
# space is part of the field.
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "lineSep": "\n"}


def write_lines(df: DataFrame, line: Column, path: str, num_files: int | None = None,
                mode: str = "errorifexists") -> None:
    """Write one text line per row; ``num_files`` sets how many files (a shuffle-free coalesce)."""
    out = df.select(line.alias("value"))
    if num_files:
        out = out.coalesce(num_files)
    out.write.mode(mode).option("lineSep", "\n").text(path)


def write_csv_new(df: DataFrame, path: str) -> None:
    """Write CSV records; fails, writing nothing, when ``path`` already exists."""
    w = df.write.mode("errorifexists")
    for k, v in CSV_OPTIONS.items():
        w = w.option(k, v)
    w.csv(path)
