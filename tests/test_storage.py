"""Versioned stored tables: newest complete version wins, nothing is deleted."""

import os
import tempfile

from tessera.operators.storage import complete_versions, read_current, replace_table


def test_replace_table_keeps_versions_and_reads_the_newest(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="tables-"), "t")
    first = replace_table(spark.createDataFrame([(1, "a")], "k int, v string"), root)
    second = replace_table(spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string"), root, partition_by=["k"])
    assert first.count() == 1 and second.columns == ["k", "v"]
    # a made-up folder of a failed write: no _SUCCESS marker, so readers skip it
    os.makedirs(os.path.join(root, "version=99999999999999999999-deadbeef"))
    assert len(complete_versions(spark, root)) == 2
    assert sorted(tuple(r) for r in read_current(spark, root).select("k", "v").collect()) == [(2, "b"), (3, "c")]
    assert len(os.listdir(root)) == 3
