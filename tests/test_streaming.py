"""Streaming jobs: results independent of arrival order and batching, and a restart
resumes without losing or repeating rows."""

import os

from pyspark.sql import functions as F

from oracle import compare
from procura.plans.common import reference_sql
from procura.sources import Tables
from procura.sources.tables import table_path
from procura.streaming import stream_jobs


def split_extract(spark, base, folder, parts):
    """Write the item extract as ``parts`` files in a scrambled row order."""
    items = Tables(spark, base).po_item
    bucket = F.pmod(F.xxhash64("doc_id", "item_id", "extracted_at"), F.lit(parts))
    paths = []
    # Newest-first bucket order, so later files often hold older versions.
    for i in reversed(range(parts)):
        path = os.path.join(folder, f"part-{parts - i:03d}")
        items.filter(bucket == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage(paths, inbox, upto):
    """Expose the first ``upto`` part files in the stream's input folder."""
    for i, path in enumerate(paths[:upto]):
        target = os.path.join(inbox, f"batch-{i:03d}.parquet")
        if not os.path.exists(target):
            data = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
            os.link(os.path.join(path, data), target)


def test_current_items_stream_with_restart(spark, sf001, tmp_path):
    parts = split_extract(spark, sf001, str(tmp_path / "parts"), 5)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    root, checkpoint = str(tmp_path / "state"), str(tmp_path / "checkpoint")
    stage(parts, str(inbox), 2)
    stream_jobs.run_current_items_stream(spark, str(inbox), root, checkpoint, files_per_batch=1)
    stage(parts, str(inbox), 5)
    stream_jobs.run_current_items_stream(spark, str(inbox), root, checkpoint, files_per_batch=1)
    result = stream_jobs.current_items_table(spark, root)
    equal, detail = compare(result, reference_sql("po_item_stream_current"), sf001)
    assert equal, detail


def test_stream_over_single_file(spark, sf001):
    result = stream_jobs.po_item_stream_current_job(spark, sf001)
    assert result.count() == Tables(spark, sf001).po_item.select("source", "doc_id", "item_id").distinct().count()
    assert table_path(sf001, "po_item").endswith("po_item.parquet")
