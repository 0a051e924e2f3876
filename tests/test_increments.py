import shutil

import pandas

from spreadbook.plans import jobs
from spreadbook.streaming import streams


def same(a, b):
    cols = a.columns
    a, b = a.checkpoint(), b.select(*cols).checkpoint()
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_equal_batch_results(spark, data_dir):
    root = f"{data_dir}/odd"
    assert same(streams.stream_flatten_odds(spark, root), jobs.flatten_odds(spark, root))
    assert same(streams.stream_event_listings(spark, root), jobs.flatten_events(spark, root))
