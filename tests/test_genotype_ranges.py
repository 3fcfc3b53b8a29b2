"""Genotype files read and cut by byte ranges. All samples and variants are made up for the test."""

from __future__ import annotations

import os
import tempfile
import zlib

import pytest
from cohortkit.sources import genotype_ranges as ranges
from cohortkit.sources.indexed_genotypes import read_indexed, whole_file


def test_a_failed_write_leaves_no_file():
    out = tempfile.mkdtemp(prefix="cohortkit-test-")
    with pytest.raises(RuntimeError), whole_file(f"{out}/x") as file:
        file.write(b"half")
        raise RuntimeError
    assert os.listdir(out) == []
