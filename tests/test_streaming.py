import os

import pyarrow.parquet as pq

from conftest import assert_frames_match, duck
from sparkfolio.streaming import event_counts as ec


def _split_copy(src_dir, dst_dir, table, parts):
    """Copy one table into several files, in file order, so the stream sees several batches."""
    os.makedirs(os.path.join(dst_dir, f"{table}.parquet"), exist_ok=True)
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    step = (t.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(dst_dir, f"{table}.parquet", f"part-{i:03d}.parquet"))


def test_accident_stream_equals_batch(spark, sf01, scratch_dir):
    data = os.path.join(scratch_dir, "data")
    _split_copy(sf01, data, "accidents", 4)
    got = ec.accident_hourly_stream_counts(spark, data, out_dir=scratch_dir).toPandas()
    want = duck(ec.HOURLY_COUNTS_SQL.replace("FROM accidents", f"FROM read_parquet('{data}/accidents.parquet/*.parquet')"), sf01)
    assert_frames_match(got, want, ["State", "hour_start"])
    # A restart from the same checkpoint finds no new input and leaves the counts unchanged.
    again = ec.accident_hourly_stream_counts(spark, data, out_dir=scratch_dir).toPandas()
    assert_frames_match(again, want, ["State", "hour_start"])


def test_forecast_stream_equals_batch(spark, sf01, scratch_dir):
    data = os.path.join(scratch_dir, "data")
    _split_copy(sf01, data, "forecasts", 3)
    got = ec.forecast_city_error_stream(spark, data, out_dir=scratch_dir).toPandas()
    want = duck(ec.CITY_ERROR_SQL.replace("FROM forecasts", f"FROM read_parquet('{data}/forecasts.parquet/*.parquet')"), sf01)
    assert_frames_match(got, want, ["city", "state", "date"])
