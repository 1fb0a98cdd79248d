"""Test the files written by exports, including after reruns and failures."""

import gzip
import json

import pytest

from gradeloom.jobs import audits, documents
from gradeloom.jobs.documents import sql
from tests.support import (
    get_data_file_mtimes,
    collect_sorted_rows,
)


def read_manifest(output_dir):
    """Read the latest manifest directly, without using gradeloom."""
    lines = max((output_dir / "manifest").glob("0*.json")).read_text().splitlines()
    return {entry["set_name"]: entry for entry in map(json.loads, lines)}


def list_exported_files(doc_set, output_dir):
    return {
        path
        for folder in read_manifest(output_dir)[doc_set.name]["folders"]
        for path in get_data_file_mtimes(output_dir / folder)
    }


def read_exported_lines(doc_set, output_dir):
    decompress = gzip.decompress if doc_set.compressed else bytes
    lines = sorted(
        line
        for path in list_exported_files(doc_set, output_dir)
        for line in decompress(path.read_bytes()).splitlines()
    )
    assert len(lines) == read_manifest(output_dir)[doc_set.name]["documents"]
    return lines


def test_staging_samples_ten_percent_of_students_with_all_their_facts(spark, dataset):
    all_students = dataset.rows(
        """SELECT s.student_id, country, count(f.student_id), count(DISTINCT academic_history_id)
        FROM student s LEFT JOIN grades_fact f ON f.student_id = s.student_id GROUP BY ALL"""
    )
    sampled_students = collect_sorted_rows(
        audits.sample_students_for_staging(spark, dataset.folder)
    )
    assert set(sampled_students) <= set(all_students)
    assert (
        abs(len(sampled_students) - len(all_students) / 10)
        <= 1.5 * len(all_students) ** 0.5
    )
