"""Streams give one result however their page files are laid out or were cut off."""

import os

import pandas as pd
import pytest

from embertide.streaming import feed_stream as fs

STREAMS = [
    fs.stream_calls_per_hour, fs.stream_late_records, fs.stream_first_seen_records,
    fs.stream_sliding_delay, fs.stream_feed_upsert,
]


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def pages(data_root):
    return pd.read_parquet(f"{data_root}/sf0.001/call_feed_pages.parquet")


@pytest.fixture(scope="module")
def shuffled(pages, tmp_path_factory):
    """The table as a folder of part files that are out of fetch order."""
    folder = tmp_path_factory.mktemp("pages") / "call_feed_pages.parquet"
    folder.mkdir()
    parts = pages.sample(frac=1, random_state=3)
    for i in range(4):
        parts.iloc[i::4].to_parquet(folder / f"part-{i}.parquet", index=False)
    return str(folder)


@pytest.mark.parametrize("stream", STREAMS)
def test_folder_out_of_order_equals_single_file(spark, data_root, scratch, shuffled, stream):
    want = rows(stream(spark, f"{data_root}/sf0.001/call_feed_pages.parquet", f"{scratch}/one"))
    assert want and rows(stream(spark, shuffled, f"{scratch}/all")) == want


def test_late_file_corrects_emitted_hours(spark, data_root, scratch, shuffled):
    want = rows(fs.stream_calls_per_hour(spark, f"{data_root}/sf0.001/call_feed_pages.parquet", f"{scratch}/one"))
    fs.run_stream(spark, shuffled, f"{scratch}/each", fs.hourly_handler(f"{scratch}/each"), files_per_batch=1)
    assert rows(fs.stream_calls_per_hour(spark, shuffled, f"{scratch}/each")) == want


def test_leftover_of_a_cut_off_write_is_ignored(spark, data_root, scratch):
    source = f"{data_root}/sf0.001/call_feed_pages.parquet"
    want = rows(fs.stream_feed_upsert(spark, source, f"{scratch}/one"))
    leftover = f"{scratch}/two/versions/batch_id=0/attempt=cut"
    os.makedirs(leftover)
    # A file that is no Parquet at all, as a stopped write may leave.
    with open(f"{leftover}/part-0.parquet", "w") as out:
        out.write("half")
    assert rows(fs.stream_feed_upsert(spark, source, f"{scratch}/two")) == want
