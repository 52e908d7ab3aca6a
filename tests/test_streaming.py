import os

from pyspark.sql import functions as F

from spcflow import schemas
from spcflow.plans import notifications as nt
from spcflow.plans import signals as sg
from spcflow.sources import read_table
from spcflow.streaming import alerts as sa
from spcflow.streaming import notifications as sn
from spcflow.streaming import signals as ss
from spcflow.testing import diff_rows, duck_connection, duck_rows, spark_rows


def _split_into_files(df, folder, n, order):
    """Write ``df`` as n files, in ``order``, to simulate arriving files."""
    rows = df.orderBy(order).collect()
    step = max(1, len(rows) // n + 1)
    for i in range(0, len(rows), step):
        df.sparkSession.createDataFrame(rows[i:i + step], df.schema).coalesce(1).write.parquet(
            os.path.join(folder, f"part{i:08d}"))


def _files(folder):
    out = []
    for d in sorted(os.listdir(folder)):
        for f in sorted(os.listdir(os.path.join(folder, d))):
            if f.endswith(".parquet"):
                out.append(os.path.join(folder, d, f))
    return out


def _stage(files, dest, k):
    """Expose the first k files in the source folder the stream watches."""
    os.makedirs(dest, exist_ok=True)
    for i, f in enumerate(files[:k]):
        target = os.path.join(dest, f"f{i:05d}.parquet")
        if not os.path.exists(target):
            os.symlink(f, target)


def test_alert_feed_restart_has_no_loss_or_repeat(spark, sf0001, scratch_dir):
    docs = read_table(spark, sf0001, "alert_doc")
    raw = os.path.join(scratch_dir, "raw")
    _split_into_files(docs, raw, 4, "created_at")
    files = _files(raw)
    src, sink, ck = (os.path.join(scratch_dir, x) for x in ("src", "sink", "ck"))
    _stage(files, src, 2)
    sa.alert_change_feed(spark, src, sink, ck)
    _stage(files, src, len(files))
    sa.alert_change_feed(spark, src, sink, ck)  # restart from the checkpoint
    got = spark.read.parquet(sink)
    assert got.count() == docs.count()
    assert got.select("id").distinct().count() == docs.count()
    assert got.filter(F.col("type") != "alert:changed").count() == 0


def test_unread_stream_equals_batch_across_restart(spark, sf0001, scratch_dir):
    n = read_table(spark, sf0001, "notification")
    raw = os.path.join(scratch_dir, "raw")
    _split_into_files(n.union(n.limit(50)), raw, 5, "user_id")  # repeats across files
    files = _files(raw)
    src, sink, ck = (os.path.join(scratch_dir, x) for x in ("src", "sink", "ck"))
    _stage(files, src, 3)
    sn.unread_count_stream(spark, src, sink, ck, max_files_per_trigger=1)
    _stage(files, src, len(files))
    sn.unread_count_stream(spark, src, sink, ck, max_files_per_trigger=1)
    got = spark_rows(sn.latest_per_key(spark, sink, ["user_id"]).select("user_id", "unread"))
    want = spark_rows(nt.unread_counts(n))
    assert got == want


def test_signal_ingest_quarantines_and_drops_copies(spark, sf0001, scratch_dir):
    sig = read_table(spark, sf0001, "machine_signal")
    bad = spark.createDataFrame([(None, 1, None, "x", None, None)], schemas.MACHINE_SIGNAL)
    raw = os.path.join(scratch_dir, "raw")
    _split_into_files(sig.unionByName(bad), raw, 4, F.col("signal_id").asc_nulls_last())
    files = _files(raw)
    src, table, quar, ck = (os.path.join(scratch_dir, x) for x in ("src", "t", "q", "ck"))
    _stage(files, src, 2)
    ss.signal_stream_ingest(spark, src, table, quar, ck, max_files_per_trigger=1)
    _stage(files, src, len(files))
    ss.signal_stream_ingest(spark, src, table, quar, ck, max_files_per_trigger=1)
    got = spark_rows(ss.read_ingested(spark, table).drop("ts_date"))
    want = spark_rows(sg.signal_reimport_dedup(sig))
    assert got == want
    assert spark.read.parquet(quar).count() == 1


def test_latest_stream_equals_sql_across_restart(spark, sf0001, scratch_dir):
    sig = read_table(spark, sf0001, "machine_signal")
    raw = os.path.join(scratch_dir, "raw")
    _split_into_files(sig, raw, 8, F.col("value_num"))  # late readings in every file
    files = _files(raw)
    src, folder, ck = (os.path.join(scratch_dir, x) for x in ("src", "latest", "ck"))
    _stage(files, src, 1)
    ss.signal_stream_latest(spark, src, folder, ck, max_files_per_trigger=1)
    _stage(files, src, len(files))
    ss.signal_stream_latest(spark, src, folder, ck, max_files_per_trigger=1)
    got = spark_rows(ss.read_latest(spark, folder))
    assert diff_rows(got, duck_rows(duck_connection(sf0001), ss.SIGNAL_STREAM_LATEST_SQL)) is None
    # A batch that runs again writes its version again, and old versions don't pile up.
    last = max(int(d[-12:]) for d in os.listdir(folder))
    ss.LatestReadings(folder)(spark.read.schema(schemas.MACHINE_SIGNAL).parquet(os.path.join(src, "f00007.parquet")), last)
    assert spark_rows(ss.read_latest(spark, folder)) == got
    assert len(os.listdir(folder)) <= ss.KEPT_VERSIONS + 1


def test_unread_deltas_stream_across_restart(spark, scratch_dir):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    changes = spark.createDataFrame(
        [(1, t, "n1", "u1", None, False), (2, t, "n2", "u1", None, False), (3, t, "n1", "u1", False, True),
         (4, t, "n3", "u2", None, True), (5, t, "n4", "u2", None, None), (6, t, "n2", "u1", False, None)],
        schemas.NOTIFICATION_CHANGE,
    )
    raw = os.path.join(scratch_dir, "raw")
    _split_into_files(changes, raw, 3, "seq")
    files = _files(raw)
    src, sink, ck = (os.path.join(scratch_dir, x) for x in ("src", "sink", "ck"))

    def run():
        stream = spark.readStream.schema(schemas.NOTIFICATION_CHANGE).parquet(src)
        q = (sn.unread_counts_from_changes(stream).writeStream.outputMode("update")
             .option("checkpointLocation", ck).foreachBatch(sn.batch_folder_writer(sink))
             .trigger(availableNow=True).start())
        q.awaitTermination()

    _stage(files, src, 1)
    run()
    _stage(files, src, len(files))
    run()
    got = sorted((r.user_id, r.unread) for r in sn.latest_per_key(spark, sink, ["user_id"]).collect())
    # u1: n1 added then read, n2 added then deleted; u2: n3 read, n4 with no read flag side
    assert got == [("u1", 0), ("u2", 0)]
