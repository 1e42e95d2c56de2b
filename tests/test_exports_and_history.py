"""Hand-worked rows for export checks, month-end stages, lookups from CSV files and the current-stage stream."""

import shutil
from datetime import date, datetime, timezone

from leadflow import jobs
from leadflow.plans.exports import export_checks
from leadflow.plans.history import pipeline_month_end
from leadflow.plans.refresh import lookup_csv_load
from leadflow.schemas import RAW_SCHEMAS
from leadflow.sources.sinks import TableStore
from leadflow.sources.tables import load_inputs
from leadflow.streaming.current_stage import deal_current_stage, deal_current_stage_stream


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_month_end_stages(spark):
    log = spark.createDataFrame([
        (1, 0, utc(2024, 1, 5), "NEW"), (1, 0, utc(2024, 3, 2), "WON"), (1, 0, utc(2024, 3, 2), "WON"),
        (2, 0, utc(2024, 1, 31, 23, 59), "NEW"), (2, 17, utc(2024, 1, 31, 23, 59), "A"), (3, 0, utc(2024, 4, 1), "NEW"),
    ], "deal_id long, pipeline_id long, created_time timestamp, stage_id string")
    deals = spark.createDataFrame([(1, 1e13), (2, None)], "id long, opportunity double")
    got = {tuple(r) for r in pipeline_month_end(log, deals).collect()}
    months = [date(2024, m, 1) for m in range(1, 5)]
    assert got == {(m, "17", "A", 1, 0.0) for m in months} | {(m, "0", "NEW", 1, 1e13) for m in months[:2]} | {
        (m, "0", "WON", 1, 1e13) for m in months[2:]} | {(months[3], "0", "NEW", 1, 0.0)}


def test_month_end_stages_of_an_empty_log(spark):
    log = spark.createDataFrame([], RAW_SCHEMAS["crm_stage_history"])
    assert pipeline_month_end(log, spark.createDataFrame([], "id long, opportunity double")).collect() == []


def test_export_checks_store_the_failing_rows(spark, data_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    counts = export_checks(load_inputs(spark, f"{data_dir}/odd"), store.begin()).collect()
    assert len(counts) == 9 and sum(c["failed"] for c in counts) > 0
    for check in counts:
        assert store.read(f"failed_{check['check_name']}").count() == check["failed"]


def test_lookups_from_csv_keep_odd_text(spark, tmp_path):
    # Values made up for the test: quotes, commas, line breaks, leading zeros and empty values.
    files = {"dim_channel": 'source_id,channel_name,source,ads_platform,medium\nWEB,"a, ""b""",,"x\ny",é\n  WEB,c,"",d,e \n',
             "dim_stage": "stage_id,stage_name\nNEW,Nuevo\n", "dim_sales_rep": "comercial_id,comercial_name\n",
             "dim_geo": "postal_code,region\n01001,Álava\n"}
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    got = sorted(map(tuple, lookup_csv_load(spark, str(tmp_path), str(tmp_path / "store")).collect()))
    assert got == [("dim_channel", "WEB", ['a, "b"', "", "x\ny", "é"], True), ("dim_channel", "WEB", ["c", "", "d", "e "], True),
                   ("dim_geo", "01001", ["Álava"], False), ("dim_stage", "NEW", ["Nuevo"], False)]
    assert TableStore(spark, str(tmp_path / "store")).read("dim_geo").count() == 1


def test_current_stage_stream_restarts_with_late_files(spark, data_dir, tmp_path):
    log = load_inputs(spark, f"{data_dir}/odd").crm_stage_history
    incoming, root = tmp_path / "incoming", str(tmp_path / "store")
    incoming.mkdir()
    for i, part in enumerate(["created_time >= '2024-07-01'", "created_time < '2024-07-01'"]):  # the later rows come first
        log.where(part).coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        for file in (tmp_path / f"part{i}").glob("*.parquet"):
            shutil.copy(file, incoming / f"{i}-{file.name}")
        deal_current_stage_stream(spark, str(incoming), root, str(tmp_path / "progress")).awaitTermination()
    got = sorted(map(tuple, deal_current_stage(TableStore(spark, root)).collect()))
    assert got == sorted(map(tuple, jobs.deal_current_stage_stream(spark, f"{data_dir}/odd").collect()))
