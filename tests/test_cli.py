"""The command line lists every job and runs one."""

import inspect

from embertide.__main__ import jobs, main


def test_every_job_takes_spark_and_tables():
    found = jobs()
    assert "top_call_types" in found and "stream_feed_upsert" in found
    for fn in found.values():
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]


def test_run_writes_parquet(spark, small, scratch):
    assert main(["run", "call_count", "--tables", small, "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").first()["count"] > 0
