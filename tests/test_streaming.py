import os

import numpy as np
import pyarrow.parquet as pq
from ordertrail.plans import feed as jobs
from ordertrail.reference_sql import reference_sql
from ordertrail.streaming import feed_stream
from tests.support import assert_matches_sql


def _land_in_files(tables_dir, landing, parts):
    """Split the landed-lines table, in landing-time order, into ``parts`` files."""
    table = pq.read_table(os.path.join(tables_dir, "order_feed.parquet")).sort_by("loaded_at")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_load_of_a_folder_resumes(spark, odd_dir, scratch):
    tables = os.path.join(scratch, "tables")
    landing = os.path.join(tables, "order_feed.parquet")
    staging = os.path.join(scratch, "staging")
    os.makedirs(landing)
    os.makedirs(staging)
    files = _land_in_files(odd_dir, staging, 4)
    for f in files[:2]:
        os.rename(f, os.path.join(landing, os.path.basename(f)))
    before = jobs.feed_incremental_load(spark, tables, root=scratch).count()
    for f in files[2:]:
        os.rename(f, os.path.join(landing, os.path.basename(f)))
    after = jobs.feed_incremental_load(spark, tables, root=scratch)
    assert 0 < before < after.count()
    assert_matches_sql(after, odd_dir, reference_sql("feed_load_publish"))
    assert spark.table(jobs.LOADED_TABLE).count() == after.count()


def test_key_history_is_summed_up(spark, odd_dir, scratch, monkeypatch):
    monkeypatch.setattr(feed_stream, "SUMMARY_EVERY", 2)
    batch = spark.read.parquet(os.path.join(odd_dir, "order_feed.parquet"))
    writer = feed_stream.FeedBatchWriter(os.path.join(scratch, "out"))
    for k in range(5):
        writer(batch, k)
    assert_matches_sql(feed_stream.loaded_lines(spark, writer.out_root), odd_dir, reference_sql("feed_load_publish"))
    assert not spark.sparkContext._jsc.getPersistentRDDs()
