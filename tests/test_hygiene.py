"""Library-wide rules: reliable lineage cuts only, and no row-at-a-time Python UDFs."""

from __future__ import annotations

import pathlib

import cartwright

SOURCES = sorted(pathlib.Path(cartwright.__file__).parent.rglob("*.py"))


def test_no_local_checkpoints():
    assert SOURCES
    for path in SOURCES:
        assert "localCheckpoint" not in path.read_text(), path


def test_python_udfs_are_vectorised():
    for path in SOURCES:
        text = path.read_text()
        assert "F.udf(" not in text and "@udf" not in text and "functions.udf" not in text, path
