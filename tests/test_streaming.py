"""Streaming jobs: the final table equals the batch result whatever the
batch boundaries, after a stop and restart, and after a batch is replayed
because the query stopped before committing it."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from retention.operators import cleaning, models, scores
from retention.sources import read_table
from tests.conftest import data_dir

SCALE = "odd"


def split_into_files(table_file: str, order_by: str | None, parts: int) -> list[str]:
    """Cut a table into ``parts`` Parquet files in ``order_by`` order (file
    order when None), as a source folder would receive them."""
    table = pq.read_table(table_file)
    if order_by:
        table = table.sort_by(order_by)
    out = tempfile.mkdtemp(prefix="stream-input-")
    step = -(-table.num_rows // parts)
    paths = []
    for k in range(parts):
        path = os.path.join(out, f"part-{k:03d}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        paths.append(path)
    return paths


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_score_partials_merge_in_any_order(spark):
    log = read_table(spark, data_dir(SCALE), "score_log")
    want = scores.latest_scores(log)
    pieces = log.randomSplit([0.2, 0.5, 0.3], seed=7)
    partials = [scores.score_partials(p) for p in reversed(pieces)]
    merged = scores.combine_score_partials(partials[0].unionByName(partials[1]).unionByName(partials[2]))
    assert _rows(merged, want.columns) == _rows(want, want.columns)


@pytest.fixture(scope="module")
def small_model(spark):
    clean = cleaning.clean_training_set(read_table(spark, data_dir("sf0.001"), "churn_history"))
    return models.fit_churn_model(clean, models.forest_classifier(num_trees=5, max_depth=4))
