"""Test that topic modeling cost scales with token count, not vocabulary size."""

import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, pmod

from linemill.models import topics


def test_per_comment_cost_does_not_scale_with_vocabulary_size(
    spark, tmp_path, monkeypatch
):
    # Scanning every vocabulary slot for each synthetic comment would take 10^11 steps.
    monkeypatch.setattr(topics, "SPARE_SLOTS", 1 << 19)
    subreddit = concat(lit("s"), col("id") % 2)
    words = (
        concat(subreddit, lit("w"), pmod(F.hash("id", lit(n)), 100)) for n in range(6)
    )
    df = spark.range(40_000).withColumns(
        {"subreddit": subreddit, "body": concat_ws(" ", *words)}
    )
    start_time = time.monotonic()
    rows = topics.discover_topics(df, str(tmp_path), topics=2, passes=2).collect()
    assert time.monotonic() - start_time < 120
    assert len(rows) == 4 and sum(row.share for row in rows) == pytest.approx(2)
