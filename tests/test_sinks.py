"""Versioned writes: a re-saved table points at the new data, the old stays readable."""

from __future__ import annotations

import pytest

from claimwright.sources import sinks, storage


def test_save_table_replaces_but_keeps_old_version(spark):
    first = sinks.save_table(spark.range(3).toDF("n"), "sample_for_test")
    first_path = spark.sql("DESCRIBE TABLE EXTENDED sample_for_test").where("col_name = 'Location'").first()[1]
    assert first.count() == 3
    second = sinks.save_table(spark.range(5).toDF("n"), "sample_for_test")
    assert second.count() == 5 and spark.table("sample_for_test").count() == 5
    assert spark.read.parquet(first_path).count() == 3


def test_writes_never_overwrite(spark, tmp_path):
    target = str(tmp_path / "out")
    storage.write_parquet(spark.range(2), target)
    with pytest.raises(Exception):
        storage.write_parquet(spark.range(4), target)
    assert spark.read.parquet(target).count() == 2


def test_committed_children_skip_unfinished(spark, tmp_path):
    parent = str(tmp_path / "batches")
    storage.write_parquet(spark.range(1), f"{parent}/a/data")
    storage.commit(spark, f"{parent}/a")
    storage.write_parquet(spark.range(1), f"{parent}/b/data")
    assert [p.rsplit("/", 1)[-1] for p in storage.committed_children(spark, parent)] == ["a"]
