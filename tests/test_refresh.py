"""Refresh jobs write whole outputs in their layouts, and count them while writing."""

from pathlib import Path

import pyarrow.parquet as pq

from leadflow import jobs
from leadflow.plans.refresh import MART_LAYOUT
from leadflow.sources.sinks import TableStore


def test_full_refresh_counts_match_queries(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    counts = {r.table_name: r.row_count for r in jobs.full_refresh(spark, folder, str(tmp_path)).collect()}
    assert len(counts) == 27
    for name in ["leads", "lead_facts", "funnel_by_cohort", "sales_rep_monthly", "clean_deals", "ad_cost_daily"]:
        assert counts[name] == getattr(jobs, name)(spark, folder).count()
    store = TableStore(spark, str(tmp_path))
    assert store.read("funnel_by_cohort").count() == counts["funnel_by_cohort"]
    for name, (part, order) in MART_LAYOUT.items():
        files = list(Path(store.current_path(name)).rglob("*.parquet"))
        assert files and all(f.parent.name.startswith(f"{part}=") for f in files)
        for f in files if order else []:
            rows = [tuple((r[c] is not None, r[c] or "") for c in order) for r in pq.ParquetFile(f).read(columns=list(order)).to_pylist()]
            assert rows == sorted(rows)


def test_rerun_writes_same_contents(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    jobs.sales_rep_refresh(spark, folder, str(tmp_path))
    first = TableStore(spark, str(tmp_path)).read("sales_rep_monthly")
    first_rows = sorted(map(tuple, first.collect()), key=repr)
    second = jobs.sales_rep_refresh(spark, folder, str(tmp_path))
    assert sorted(map(tuple, second.collect()), key=repr) == first_rows


def test_seed_load_strips_leading_space(spark, data_dir, tmp_path):
    jobs.seed_load(spark, f"{data_dir}/odd", str(tmp_path))
    stored = TableStore(spark, str(tmp_path)).read("dim_channel")
    assert all(not (r.source_id or "x")[0].isspace() for r in stored.collect())


def test_invariant_checks_hold_on_odd_tables(spark, data_dir):
    got = {r.check_name: r.holds for r in jobs.funnel_invariant_checks(spark, f"{data_dir}/odd").collect()}
    assert len(got) == 8 and all(got.values())
