"""Tests for SQL database sources."""

import json

import pytest
from gradeloom.jobs import wide
from gradeloom.jobs.wide.sql import LONG_GRADES
from gradeloom.sources.jdbc import SqlDatabase


def test_repr_does_not_expose_credentials():
    # The URL and password are dummy test values.
    assert "sesame" not in repr(
        SqlDatabase("jdbc:example://host/db?password=sesame", {"password": "sesame"})
    )
