"""Read and write profiles as Parquet, JSON or CSV, or as a table of daily snapshot partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.functions.dates import format_run_date
from idweave.sources.folders import join_path, publish, write_table

FORMATS = ("parquet", "json", "csv")
ID_MAP_TYPE = "map<string,array<string>>"
PROFILE_SCHEMA = f"identity_id string, id_map {ID_MAP_TYPE}, generate_date string"

# CSV has no map type, so id_map is serialized as JSON, which also escapes line breaks.
# Quotes are doubled per RFC 4180, for compatibility with other tools.
_CSV_SCHEMA = "identity_id string, id_map string, generate_date string"
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def require_format(file_format: str) -> None:
    """Raise ``ValueError`` if the profile format is not supported."""
    if file_format not in FORMATS:
        raise ValueError(
            f"profile format must be one of {', '.join(FORMATS)}, not {file_format!r}"
        )


def write_profiles(
    profiles: DataFrame, directory: str, file_format: str = "parquet"
) -> None:
    """Write profiles to a directory, replacing previous output only after the write succeeds."""
    require_format(file_format)
    if file_format == "csv":
        writer = profiles.withColumn("id_map", F.to_json("id_map")).write.options(
            **_CSV_OPTIONS
        )
    else:
        writer = profiles.write
    publish(profiles.sparkSession, directory, writer.format(file_format).save)


def read_profiles(
    spark: SparkSession, directory: str, file_format: str = "parquet"
) -> DataFrame:
    """Read profiles from a directory. Corrupt files fail the read instead of producing null profiles."""
    require_format(file_format)
    reader = spark.read.format(file_format).option("mode", "FAILFAST")
    if file_format != "csv":
        return reader.schema(PROFILE_SCHEMA).load(str(directory))
    csv_df = reader.schema(_CSV_SCHEMA).options(**_CSV_OPTIONS).load(str(directory))
    return csv_df.withColumn(
        "id_map", F.from_json("id_map", ID_MAP_TYPE, {"mode": "FAILFAST"})
    )


def write_snapshot(profiles: DataFrame, table_dir: str, run_date: str) -> None:
    """Write the ``run_date`` partition. A rerun overwrites only that partition, even if ``profiles`` is empty."""
    write_table(
        profiles.drop("generate_date"),
        join_path(table_dir, f"generate_date={format_run_date(run_date)}"),
    )


def read_snapshot(spark: SparkSession, table_dir: str, run_date: str) -> DataFrame:
    """Read the profiles for ``run_date``, pruning all other partitions."""
    return read_profiles(spark, table_dir).filter(F.col("generate_date") == run_date)
