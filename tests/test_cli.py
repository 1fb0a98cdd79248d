"""Tests for the command-line interface."""

import pytest

from gradeloom import cli
from gradeloom.jobs.documents.sql import GRADE_DOCUMENTS


def run(spark, *args):
    cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


def test_help_shows_description_for_every_job(capsys):
    parser = cli.build_parser()
    for job_name in cli.JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([job_name, "--help"])
        assert cli.JOBS[job_name].__doc__.split()[0] in capsys.readouterr().out


def test_option_types_match_job_parameter_types():
    parse_args = cli.build_parser().parse_args
    args = parse_args(
        ["migrate_wide_tables", "--mode", "upsert", "--strict", "--conf", "a=b"]
    )
    assert (args.mode, args.strict, args.conf) == ("upsert", True, ["a=b"])
    assert parse_args(["lookup_terms", "--years", "2008", "2021"]).years == [2008, 2021]
    with pytest.raises(SystemExit):
        parse_args(["migrate_wide_tables", "--mode", "append"])


def test_missing_required_source_option_raises(spark):
    with pytest.raises(ValueError, match="--source"):
        run(spark, "retake_outcomes")
