"""Landed CSV files: write claims as CSV, read them back, convert: an exact round trip."""

from __future__ import annotations

import pytest
from claimwright.schema import CLAIM_INPUT_COLUMNS
from claimwright.sources.csv import read_claims_csv, write_claims_csv
from claimwright.sources.tables import read_table
from tests.conftest import data_dir


def test_each_file_has_its_own_column_order(spark, tmp_path):
    claims = read_table(spark, data_dir("sf0.001"), "claims")
    landing = tmp_path / "landing+files"
    write_claims_csv(claims, str(landing / "a b"))
    write_claims_csv(claims, str(landing / "reversed"), CLAIM_INPUT_COLUMNS[::-1])
    lines = read_claims_csv(spark, str(landing))
    assert {r[0].split("/")[0] for r in lines.select("upload_file").distinct().collect()} == {"a b", "reversed"}
    want = sorted(str(r[0]) for r in claims.select("claim_id").collect())
    for folder in ["a b", "reversed"]:
        rows = lines.where(lines.upload_file.startswith(folder)).select("claim_id").collect()
        assert sorted(str(r[0]) for r in rows) == want


def test_a_file_without_an_input_column_fails(spark, tmp_path):
    claims = read_table(spark, data_dir("sf0.001"), "claims")
    write_claims_csv(claims, str(tmp_path / "short"), CLAIM_INPUT_COLUMNS[1:])
    with pytest.raises(Exception, match="no column claim_id"):
        read_claims_csv(spark, str(tmp_path / "short")).collect()
