"""Tests for schema enforcement on source tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gradeloom.jobs import wide
from gradeloom.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.support import Dataset, assert_same_rows


def test_resolves_columns_by_name_and_ignores_extra_columns(spark, tmp_path):
    columns = {"Semester": 2, "weekday": 3, "year": 2021, "date_id": 20210901}
    dates = pa.table(
        {name: pa.array([value], pa.int32()) for name, value in columns.items()}
    )
    pq.write_table(dates, tmp_path / "date_dim.parquet")
    dates_df = Warehouse.from_folder(spark, tmp_path).dates
    assert dates_df.dtypes == [
        ("date_id", "bigint"),
        ("year", "int"),
        ("semester", "int"),
    ]
    assert_same_rows(dates_df, [(20210901, 2021, 2)])


def test_missing_columns_raise_instead_of_reading_as_null(spark, tmp_path):
    pq.write_table(pa.table({"date_id": [20210901]}), tmp_path / "date_dim.parquet")
    with pytest.raises(ValueError, match="lacks the columns year, semester"):
        Warehouse.from_folder(spark, tmp_path).table("date_dim")


def test_migration_api_rejects_fact_table_with_missing_column(spark, tmp_path):
    source = Dataset.of(tmp_path / "a source", **make_edge_case_tables())
    pq.write_table(
        source.sql("SELECT * EXCLUDE (program_id) FROM grades_fact"),
        f"{source.folder}/grades_fact.parquet",
    )
    with pytest.raises(ValueError, match="lacks the columns program_id"):
        wide.migrate_wide_tables(spark, source.folder, tmp_path / "namespace")
    assert not (tmp_path / "namespace").exists()
