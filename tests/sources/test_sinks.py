"""Tests for calls to sink connectors and receivers, using recording test doubles instead of a database."""

import re

import pytest
from pyspark.errors import PySparkException

from gradeloom.jobs import documents, wide
from gradeloom.sources.receivers import RecordingReceiver
from gradeloom.sources.wide_tables import BY_TERM, LAYOUTS


def test_job_fails_when_one_table_rejects_batch(spark, awkward, tmp_path):
    receiver = RecordingReceiver(tables={BY_TERM.name: set(BY_TERM.key)})
    with pytest.raises(PySparkException, match="refused: grades_fact_v2 has no column"):
        wide.send_wide_insert_batches(
            spark, awkward.folder, tmp_path, receiver, replication_factor=2
        )
    assert receiver.namespace == ("warehouse_2", 2)
    assert receiver.emptied == [layout.name for layout in LAYOUTS]
    assert not list((tmp_path / "sent_batches/_versions").iterdir())
