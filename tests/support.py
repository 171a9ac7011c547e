"""Helpers for building small test inputs and comparing results."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heliofleet.schemas import TABLE_SCHEMAS

START = datetime(2024, 1, 1)


def at(step: float, start: datetime = START) -> datetime:
    """Return the timestamp ``step`` five-minute intervals after ``start``."""
    return start + timedelta(minutes=5 * step)


def make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dictionaries. Dictionaries may omit columns."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Build a DataFrame from tuples or dictionaries. Dictionaries may omit columns."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def readings(spark: SparkSession, **datasets: dict[str, Sequence]) -> DataFrame:
    """Build readings for plant 1 at five-minute intervals per channel. A value of ``...`` omits that row."""
    rows = [
        (1, dataset, channel, at(step), value)
        for dataset, channels in datasets.items()
        for channel, channel_values in channels.items()
        for step, value in enumerate(channel_values)
        if value is not ...
    ]
    return table(
        spark,
        "plant_id bigint, dataset string, channel string, ts timestamp_ntz, reading double",
        rows,
    )


def values(rows: DataFrame, *columns: str, by: Sequence[str] = ("ts",)) -> list:
    """Collect one column as a list, or several as a list of tuples, sorted by the ``by`` columns."""
    records = (
        rows.toArrow()
        .sort_by([(name, "ascending") for name in by])
        .select(list(columns))
        .to_pylist()
    )
    return [
        tuple(record.values()) if len(columns) > 1 else record[columns[0]]
        for record in records
    ]


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan, or the final executed plan if the DataFrame has already been collected."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats are compared with a rounding tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        left, right = actual[name], expected[name]
        if name in float_columns:
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-8, atol=1e-8, equal_nan=True
            )
            matches &= left.is_null().to_numpy() == right.is_null().to_numpy()
        else:
            matches = np.array(
                left.equals(right) or [x == y for x, y in zip(left, right)]
            )
        first_mismatch = matches.argmin() if matches.size else 0
        assert (
            matches.all()
        ), f"{name}: {actual.slice(first_mismatch, 1).to_pylist()} != {expected.slice(first_mismatch, 1).to_pylist()}"


def label_by_density(
    adjacency: np.ndarray, min_neighbours: int
) -> tuple[np.ndarray, list[int | None]]:
    """Run DBSCAN on a dense adjacency matrix. Return the core-point mask and each point's cluster label.

    The label is the lowest core-point index in the cluster, or None for noise.
    """
    is_core = adjacency.sum(axis=1) >= min_neighbours
    n_points = len(adjacency)
    labels = np.where(is_core, np.arange(n_points), n_points)
    for _ in range(n_points):
        labels = np.where(adjacency & is_core, labels, n_points).min(axis=1)
    return is_core, [None if label == n_points else label for label in labels]


def make_folder(root_dir: Path, files: dict[str, str | bytes]) -> str:
    """Write each file byte for byte to its relative path under ``root_dir`` and return the directory path."""
    for name, content in files.items():
        (root_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root_dir)
