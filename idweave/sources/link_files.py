"""Link files: headerless UTF-8 text with one link per line and nine semicolon-delimited fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from idweave.sources.scratch import scratch_path

ENDPOINT_FIELDS = ("left_type", "left_value", "right_type", "right_value")
DETAIL_FIELDS = ("link_label", "extra_json", "link_date", "link_group", "source_name")
LINK_FIELDS = ENDPOINT_FIELDS + DETAIL_FIELDS
LINK_SCHEMA = StructType([StructField(name, StringType()) for name in LINK_FIELDS])

# Matches one field and its trailing semicolon. Quotes are recognized and stripped only around a whole field.
_FIELD_PATTERN = r'"?((?<=")[^"]*(?=";)|(?<!")[^;]*)"?;'


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``value`` into nine string fields, skipping lines that are empty or only ASCII whitespace.

    Empty and missing fields become null and extra fields are dropped, so a malformed line is quarantined
    instead of failing the run. Values are not trimmed or cast. Spark's CSV reader is not used, because
    it skips lines of control characters and fails on a line with too many fields.
    """
    line = F.col("value")
    has_quotes = line.startswith('"') | line.contains(';"')
    unquoted = F.regexp_extract_all(F.concat(line, F.lit(";")), F.lit(_FIELD_PATTERN))
    fields = (
        F.when(has_quotes, unquoted)
        .otherwise(F.split(line, ";", len(LINK_FIELDS) + 1))
        .alias("fields")
    )
    columns = (
        F.nullif(F.get("fields", index), F.lit("")).alias(name)
        for index, name in enumerate(LINK_FIELDS)
    )
    return lines.filter(line.rlike(r"\S")).select(fields).select(*columns)


def read_link_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the link files at ``path`` into a DataFrame with ``LINK_SCHEMA``."""
    return parse_lines(spark.read.text(str(path)))


def stream_link_files(
    spark: SparkSession, directory: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like :func:`read_link_files`, but stream files as they arrive in a directory."""
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    return parse_lines(reader.text(str(directory)))


def write_lines(lines: DataFrame, directory: str) -> None:
    """Append the ``line_text`` column of a raw line archive to a directory as text files."""
    lines.select("line_text").write.mode("append").text(str(directory))


def restore_link_files(lines: DataFrame) -> str:
    """Write a raw line archive to scratch space as link files and return their directory."""
    directory = scratch_path(lines.sparkSession, "link-files")
    write_lines(lines, directory)
    return directory
