"""Erasing customers from tables and written results, on made-up rows."""

from __future__ import annotations

import pytest

from retention.plans import erasure
from retention.plans.erasure import CUSTOMER_TABLES, run_erase_customers
from retention.sources.tables import table_path

#: Customers of each table's rows.
ROWS = {"churn_history": [1, 1, 2, None], "new_customers": [3], "churn_outcomes": [], "score_log": [1, 3, 3, 3], "contact_log": [2, 2]}


@pytest.fixture
def tables(spark, tmp_path):
    for name, ids in ROWS.items():
        rows = [(i, f"{name} {i}") for i in ids]
        spark.createDataFrame(rows, "customer_id long, note string").write.parquet(table_path(str(tmp_path / "in"), name))
    return str(tmp_path / "in")


def requests(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "customer_id long")


def test_receipt_and_remaining_rows(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    receipt = run_erase_customers(spark, tables, requests(spark, 1, 3, 3, 7, None), out)
    assert receipt.columns == ["customer_id", *CUSTOMER_TABLES]
    assert sorted(map(tuple, receipt.collect())) == [(1, 2, 0, 0, 1, 0), (3, 0, 1, 0, 3, 0), (7, 0, 0, 0, 0, 0)]
    for name, ids in ROWS.items():
        left = spark.read.parquet(table_path(out, name))
        assert left.columns == ["customer_id", "note"]
        assert sorted(r.note for r in left.collect()) == sorted(f"{name} {i}" for i in ids if i not in (1, 3))
        assert spark.read.parquet(table_path(tables, name)).count() == len(ids)
    again = run_erase_customers(spark, out, requests(spark, 1, 3), str(tmp_path / "again"))
    assert {tuple(r)[1:] for r in again.collect()} == {(0, 0, 0, 0, 0)}
    with pytest.raises(FileExistsError):
        run_erase_customers(spark, tables, requests(spark, 1), out)


def test_predictions_and_target_lists(spark, tables, tmp_path):
    scored, out = str(tmp_path / "scored"), str(tmp_path / "out")
    rows = spark.createDataFrame([(1, 3, "Ann", 0.9), (2, 2, "Bo", 0.8), (3, 5, None, 0.7)], "rank long, customer_id long, name string, score double")
    rows.write.orc(f"{scored}/predictions")
    for name in ("quarantine", "target_list"):
        rows.write.parquet(f"{scored}/{name}")
    run_erase_customers(spark, tables, requests(spark, 3), out, scored)
    assert {r.customer_id for r in spark.read.orc(f"{out}/scored/predictions").collect()} == {2, 5}
    assert sorted((r["rank"], r["name"]) for r in spark.read.parquet(f"{out}/scored/target_list").collect()) == [(2, "Bo"), (3, None)]
    assert sorted(r.value for r in spark.read.text(f"{out}/scored/targets").collect()) == ['""', "Bo"]


def test_nothing_is_confirmed_if_a_customer_is_left(spark, tables, tmp_path, monkeypatch):
    """Made-up fault: the written table is the old one."""
    monkeypatch.setattr(erasure, "write_table", lambda rows, path: spark.read.parquet(table_path(tables, "churn_history")))
    with pytest.raises(erasure.ErasureError):
        run_erase_customers(spark, tables, requests(spark, 1), str(tmp_path / "out"))
    assert not (tmp_path / "out" / "receipt").exists()
