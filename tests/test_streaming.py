"""Streaming jobs: restarts, late and repeated rows, arrival order."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tessera.plans import clickstream, ledger, subscriptions
from tessera.sources import read_table
from tessera.streaming import jobs


def _chunks(path: str, n: int, reverse: bool = False) -> list[pa.Table]:
    table = pq.read_table(path)
    # rows are dealt round-robin, so every chunk holds rows of every period
    parts = [table.take(list(range(i, table.num_rows, n))) for i in range(n)]
    return parts[::-1] if reverse else parts


def _write(folder: str, table_name: str, i: int, data: pa.Table) -> None:
    pq.write_table(data, os.path.join(folder, f"{table_name}-{i:03d}.parquet"))


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("reverse", [False, True])
def test_balances_survive_restart_and_late_rows(spark, data_root, reverse):
    src_dir = os.path.join(data_root, "sf0.01")
    folder, home = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="home-")
    chunks = _chunks(os.path.join(src_dir, "customer_transactions.parquet"), 4, reverse)
    for i, c in enumerate(chunks[:2]):
        _write(folder, "customer_transactions", i, c)
    jobs.add_transactions(spark, folder, home, max_files=1)
    partial = jobs.current_balances(spark, home).count()
    for i, c in enumerate(chunks[2:], start=2):
        _write(folder, "customer_transactions", i, c)
    jobs.add_transactions(spark, folder, home, max_files=1)
    expected = ledger.closing_balance_job(spark, src_dir)
    assert partial > 0
    assert _same(jobs.current_balances(spark, home), expected)
    jobs.add_transactions(spark, folder, home)
    assert _same(jobs.current_balances(spark, home), expected)


def test_visit_summaries_ignore_repeated_events(spark, data_root):
    src_dir = os.path.join(data_root, "sf0.01")
    folder, home = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="home-")
    chunks = _chunks(os.path.join(src_dir, "web_events.parquet"), 3, reverse=True)
    _write(folder, "web_events", 0, chunks[0])
    pages = read_table(spark, src_dir, "page_hierarchy")
    jobs.add_events(spark, folder, home)
    _write(folder, "web_events", 1, chunks[1])
    _write(folder, "web_events", 2, chunks[2])
    # the same events delivered a second time
    _write(folder, "web_events", 3, chunks[0].slice(0, 500))
    jobs.add_events(spark, folder, home, max_files=2)
    assert _same(jobs.current_visit_summaries(spark, home, pages), clickstream.visit_summary_job(spark, src_dir))


def test_current_plan_upsert_is_idempotent_and_order_free(spark, edge_dir):
    src_dir = edge_dir
    subs = read_table(spark, src_dir, "subscriptions")
    expected = subscriptions.current_plans(subs)
    root = os.path.join(tempfile.mkdtemp(prefix="plans-"), "current")
    halves = subs.randomSplit([0.5, 0.5], seed=7)
    jobs.upsert_current_plans(spark, root, halves[1])
    jobs.upsert_current_plans(spark, root, halves[0])
    once = jobs.upsert_current_plans(spark, root, halves[0])
    assert _same(once, expected)
    assert once.count() == subs.select("customer_id").distinct().count()


def test_current_plan_stream_matches_batch(spark, data_root):
    src_dir = os.path.join(data_root, "sf0.01")
    folder, home = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="home-")
    for i, c in enumerate(_chunks(os.path.join(src_dir, "subscriptions.parquet"), 3, reverse=True)):
        _write(folder, "subscriptions", i, c)
    jobs.maintain_current_plans(spark, folder, home, max_files=1)
    got = jobs.read_current_plans(spark, os.path.join(home, "current_plans"))
    assert _same(got, subscriptions.current_plans(read_table(spark, src_dir, "subscriptions")))


def test_tables_with_a_longer_name_are_not_read(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="src-")
    rows = pq.read_table(os.path.join(small, "subscriptions.parquet"))
    pq.write_table(rows.slice(0, 50), os.path.join(folder, "subscriptions.parquet"))
    pq.write_table(rows.slice(50, 20), os.path.join(folder, "subscriptions-001.parquet"))
    pq.write_table(rows.slice(70), os.path.join(folder, "subscriptions_old.parquet"))
    expected = subscriptions.current_plans(spark.createDataFrame(rows.slice(0, 70).to_pandas(), "customer_id bigint, plan_id int, start_date date"))
    assert _same(jobs.current_plan_upsert_job(spark, folder), expected)


def test_a_job_continues_in_its_folder(spark, data_root):
    src_dir = os.path.join(data_root, "sf0.001")
    folder, home = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="home-")
    first, second = _chunks(os.path.join(src_dir, "customer_transactions.parquet"), 2)
    _write(folder, "customer_transactions", 0, first)
    before = jobs.balance_stream_job(spark, folder, home).collect()
    _write(folder, "customer_transactions", 1, second)
    assert before and _same(jobs.balance_stream_job(spark, folder, home), ledger.closing_balance_job(spark, src_dir))


STREAMED = [
    ("customer_transactions", jobs.balance_stream_job, ledger.closing_balance_job),
    ("web_events", jobs.visit_summary_stream_job, clickstream.visit_summary_job),
    ("subscriptions", jobs.current_plan_upsert_job, lambda s, d: subscriptions.current_plans(read_table(s, d, "subscriptions"))),
]


@pytest.mark.parametrize("table, stream, batch", STREAMED)
def test_streams_read_folders_and_notice_replaced_files(spark, data_root, table, stream, batch):
    folder = tempfile.mkdtemp(prefix="src-")
    small = os.path.join(data_root, "sf0.001")
    if table == "web_events":
        pq.write_table(pq.read_table(os.path.join(small, "page_hierarchy.parquet")), os.path.join(folder, "page_hierarchy.parquet"))
    rows = pq.read_table(os.path.join(small, f"{table}.parquet"))
    parts = os.path.join(folder, f"{table}.parquet")
    os.mkdir(parts)
    half = rows.num_rows // 2
    pq.write_table(rows.slice(0, half), os.path.join(parts, "part-0.parquet"))
    pq.write_table(rows.slice(half), os.path.join(parts, "part-1.parquet"))
    found = stream(spark, folder)
    assert found.count() > 0 and _same(found, batch(spark, folder))
    pq.write_table(rows.slice(half, half // 2), os.path.join(parts, "part-1.parquet"))
    assert _same(stream(spark, folder), batch(spark, folder))
