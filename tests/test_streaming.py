"""The streamed panel equals the batch panel, across restarts and replayed batches."""

import glob
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from aerogap.operators import panel
from aerogap.sources.readings import READINGS_SCHEMA, clean_readings, read_readings
from aerogap.streaming import panel_stream as ps
from tests.frames import assert_same


def _land_in_arrival_order(root, folder, parts=4):
    """Slice the readings table by arrival time into single files readings-1..n, oldest first."""
    table = pq.read_table(f"{root}/readings.parquet")
    table = table.sort_by([("loaded_at", "ascending"), ("reading_id", "ascending")])
    size = -(-table.num_rows // parts)
    paths = []
    for part in range(parts):
        path = f"{folder}/readings-{part + 1}.parquet"
        pq.write_table(table.slice(part * size, size), path)
        paths.append(path)
    return paths


def test_stream_survives_restart_and_matches_batch(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-")
    staged = tempfile.mkdtemp(prefix="staged-")
    files = _land_in_arrival_order(root, staged)
    # First run sees only the two oldest files, one per micro-batch.
    for path in files[:2]:
        shutil.copy(path, landing)
    ps.run_panel_stream(spark, landing, out, files_per_batch=1)
    # The rest arrive while the job is down; the restart resumes from its checkpoint.
    for path in files[2:]:
        shutil.copy(path, landing)
    ps.run_panel_stream(spark, landing, out, files_per_batch=1)

    clean = clean_readings(read_readings(spark, f"{root}/readings.parquet"))
    assert_same(ps.clean_panel(spark, out).toPandas(), clean.toPandas())
    assert_same(ps.daily(spark, out).toPandas(), panel.daily_coverage(clean).toPandas())
    revised = spark.read.parquet(f"{out}/revisions").select("epoch").distinct().count()
    assert revised == 4


def test_stream_reads_a_table_stored_as_a_folder_of_files(spark, data_dir):
    raw = read_readings(spark, f"{data_dir}/sf0.001/readings.parquet")
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    raw.repartition(3).write.parquet(f"{landing}/readings.parquet")
    ps.run_panel_stream(spark, landing, out)
    assert_same(ps.clean_panel(spark, out).toPandas(), clean_readings(raw).toPandas())
    assert_same(ps.daily(spark, out).toPandas(), panel.daily_coverage(clean_readings(raw)).toPandas())
    assert_same(ps.station_days(spark, out).toPandas(), panel.station_daily_coverage(clean_readings(raw)).toPandas())


def test_replayed_batch_changes_nothing(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="replay-")
    raw = read_readings(spark, f"{root}/readings.parquet")
    handler = ps.PanelUpsert(out)
    handler(raw, 0)
    first = ps.clean_panel(spark, out).toPandas()
    handler(raw, 0)
    assert_same(ps.clean_panel(spark, out).toPandas(), first)


def test_batch_stopped_while_replacing_partitions_is_replayed_whole(spark, data_dir, monkeypatch):
    """The first write of each table is cut short: one of its days is gone when the job stops."""
    raw = read_readings(spark, f"{data_dir}/sf0.001/readings.parquet").where("reading_id is not null")
    halves = [raw.where("reading_id % 2 = 0"), raw.where("reading_id % 2 = 1")]
    out = tempfile.mkdtemp(prefix="stopped-")
    handler = ps.PanelUpsert(out)
    handler(halves[0], 0)
    write = ps.store.write_partitioned

    for table in ("panel", "station_days", "daily"):
        def stop(df, path, partition_by):
            if not path.endswith(f"/{table}"):
                return write(df, path, partition_by)
            shutil.rmtree(sorted(glob.glob(f"{path}/{partition_by[0]}=*"))[0])
            raise InterruptedError(table)

        monkeypatch.setattr(ps.store, "write_partitioned", stop)
        with pytest.raises(InterruptedError):
            handler(halves[1], 1)
    monkeypatch.setattr(ps.store, "write_partitioned", write)
    handler(halves[1], 1)

    clean = clean_readings(raw)
    assert_same(ps.clean_panel(spark, out).toPandas(), clean.toPandas())
    assert_same(ps.daily(spark, out).toPandas(), panel.daily_coverage(clean).toPandas())
    assert_same(ps.station_days(spark, out).toPandas(), panel.station_daily_coverage(clean).toPandas())


def test_a_feed_without_a_usable_row_leaves_empty_coverage(spark, tmp_path):
    # Made up for the test: a reading of a series that the model does not carry.
    rows = spark.createDataFrame([(1, "a", "s1", "co", "2020-01-01 00:00:00", 1.0, None)], READINGS_SCHEMA)
    rows.write.parquet(f"{tmp_path}/in/readings.parquet")
    out = f"{tmp_path}/out"
    ps.run_panel_stream(spark, f"{tmp_path}/in", out)
    assert [t(spark, out).count() for t in (ps.clean_panel, ps.station_days, ps.daily)] == [0, 0, 0]
