"""Helpers for building test inputs and comparing results."""

from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from idweave.sources.link_files import LINK_FIELDS

TABLES = (
    "id_links",
    "link_lines",
    "weighted_links",
    "graph_vertices",
    "graph_edges",
    "account_records",
    "id_activity",
    "id_requests",
    "link_reviews",
    "merge_reviews",
    "id_types",
    "blocked_ids",
)
LINK_ARROW_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in LINK_FIELDS),
        ("arrived_at", pa.timestamp("us", "UTC")),
    ]
)


def utc_timestamp(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def end(identifier):
    """Return ``(type, value)`` for an identifier given as a tuple or a ``type=value`` string."""
    return (
        tuple(identifier.split("=", 1)) if isinstance(identifier, str) else identifier
    )


def link(
    left,
    right,
    arrived_at="2024-03-01",
    label=None,
    json=None,
    day="20240301",
    group="web",
    source="test.feed",
):
    """Build an ``id_links`` row."""
    return (
        *end(left),
        *end(right),
        label,
        json,
        day,
        group,
        source,
        utc_timestamp(arrived_at),
    )


def arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_links_df(spark, rows):
    return spark.createDataFrame(arrow_table(rows, LINK_ARROW_SCHEMA))


def make_df(spark, rows, *column_names):
    """Create a DataFrame from non-empty rows, inferring the schema from the Python values."""
    return spark.createDataFrame(
        pa.table(dict(zip(column_names, zip(*rows), strict=True)))
    )


def write_data_dir(output_dir, template_dir, rows_by_table, keep_rows):
    """Write ``rows_by_table`` using the table schemas in ``template_dir``, including its rows if ``keep_rows``."""
    for name in TABLES:
        table = pq.read_table(template_dir / f"{name}.parquet")
        new_rows = arrow_table(rows_by_table.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, new_rows]) if keep_rows else new_rows,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_table_rows(data_dir, table_name):
    """Read an input table as a list of dictionaries."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_duckdb(query, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def bag(result):
    """Collect a Spark DataFrame or an Arrow table into a multiset of row tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return Counter(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def rows(result):
    """Collect the rows into a set, asserting that there are no duplicates."""
    row_counts = bag(result)
    assert set(row_counts.values()) <= {1}
    return set(row_counts)


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9f}")
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def assert_matches_sql(result, query, data_dir):
    expected = run_duckdb(query, data_dir)
    assert result.columns == expected.column_names
    assert bag(result) == bag(expected)


def physical_plan(result):
    return result._jdf.queryExecution().executedPlan().toString()
