"""Tests for ingesting raw files into Bronze. All records, including malformed ones, are synthetic."""

import hashlib
import json
import os

import pytest
from tallyhouse.functions.text import file_name
from tallyhouse.plans.entries import raw_entries
from tallyhouse.sources import landing
from tallyhouse.sources.assets import extract_asset_metadata, read_assets
from tests.support import rows_of


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    return inbox_dir


def test_asset_metadata_includes_empty_files(spark, inbox):
    contents = {"50% a+b.pdf": b"x", "empty one.pdf": b"", "full.pdf": b"abc"}
    for name, content in {**contents, "full.pdf.json": b"{}"}.items():
        (inbox / name).write_bytes(content)
    metadata_df = extract_asset_metadata(read_assets(spark, str(inbox), "*.pdf"))
    assert rows_of(
        metadata_df.select("file_name", "file_size_bytes", "sha256_checksum")
    ) == [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in contents.items()
    ]
