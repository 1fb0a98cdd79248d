"""Test the stored output of dimension change jobs, including after failures and reruns."""

import pytest

from gradeloom.jobs import changes, documents, wide
from gradeloom.jobs.changes import sql
from gradeloom.sources.warehouse import CHANGING_KEYS, Warehouse
from gradeloom.sources.wide_tables import BY_TERM, read_stored_cells, wide_tables
from tests.awkward import make_edge_case_tables
from tests.support import Dataset, Outage, assert_same_table, outage_while_writing


@pytest.fixture(scope="module")
def changed(tmp_path_factory):
    """The edge-case warehouse with its dimension changes upserted in plain Python."""
    tables = make_edge_case_tables()
    for name, key_columns in CHANGING_KEYS.items():
        sorted_changes = sorted(
            tables[f"{name}_changes"],
            key=lambda row: (row["posted_at"], row["change_id"]),
        )
        tables[name] = {
            tuple(map(row.get, key_columns)): row
            for row in tables[name] + sorted_changes
        }.values()
    return Dataset.of(tmp_path_factory.mktemp("changed"), **tables)


@pytest.fixture
def without_facts(spark, awkward):
    source = Warehouse.from_folder(spark, awkward.folder)
    return Warehouse(
        spark,
        lambda name: (
            pytest.fail("read the facts")
            if name == "grades_fact"
            else source.table(name)
        ),
    )


def test_relabelling_preserves_rows_and_is_idempotent(
    spark, awkward, without_facts, tmp_path
):
    expected = (
        wide.migrate_wide_tables(spark, awkward.folder, tmp_path)
        .drop("label", "grade")
        .distinct()
        .toArrow()
    )
    with outage_while_writing(BY_TERM.name), pytest.raises(Outage):
        changes.relabel_recoded_courses(spark, without_facts, tmp_path)
    assert_same_table(
        changes.relabel_recoded_courses(spark, without_facts, tmp_path),
        awkward.sql(sql.RELABELLED_COLUMNS),
    )
    assert (
        changes.relabel_recoded_courses(spark, without_facts, tmp_path)
        .filter("cells_before != cells_after")
        .isEmpty()
    )
    assert_same_table(
        read_stored_cells(wide_tables(spark, tmp_path))
        .drop("label", "grade")
        .distinct(),
        expected,
    )
