"""Hand-worked rows and brute-force versions of the reports on deals' timelines, ad spend and stalled deals."""

import math
import re
import shutil
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from leadflow import jobs
from leadflow.plans.ad_watch import campaign_place_overlap, unusual_ad_spend
from leadflow.plans.timelines import stage_at_visit, time_to_win_curve
from leadflow.plans.versions import deal_versions, merge_export
from leadflow.rules import DEFAULT_RULES
from leadflow.schemas import RAW_SCHEMAS
from leadflow.sources.sinks import TableStore
from leadflow.streaming.follow_up import FOLLOW_UPS, contact_follow_up_stream, contacts_to_call
from leadflow.streaming.stalled import STALLS, stalled_deals_stream

LOG = "deal_id long, pipeline_id long, created_time timestamp, stage_id string"


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_stage_at_visit_takes_the_latest_change_before_it(spark):
    log = spark.createDataFrame([
        (1, 0, utc(2024, 1, 5, 10), "NEW"), (1, 0, utc(2024, 3, 2, 9), "CALL"), (1, 17, utc(2024, 3, 2, 9), "A"),
        (1, 17, utc(2024, 3, 2, 9), None), (1, 0, utc(2024, 3, 2, 9, 1), "LATER"), (2, 0, utc(2024, 5, 1), "NEW"),
    ], LOG)
    fields = spark.createDataFrame(
        [(1, utc(2024, 3, 2, 9)), (1, utc(2024, 3, 2, 9)), (1, utc(2024, 3, 1)), (1, None), (2, utc(2024, 4, 30)), (3, utc(2024, 1, 1))],
        "deal_id long, fecha_visita_ timestamp")
    got = stage_at_visit(fields, log).select("deal_id", F.date_format("visit_time", "dd").cast("int"), "funnel_id", "stage_id_history", "days_since_change")
    assert rows(got) == Counter([("1", 2, "17", "A", 0), ("1", 1, "0", "NEW", 55), ("2", 30, None, None, None), ("3", 1, None, None, None)])


def test_win_curve_of_a_few_deals(spark):
    def deal(number, stage, created, closed=None, title="Kitchen", category=0):
        return (number, title, 1, number, category, stage, created, closed, "WEB", 1.0)

    start = utc(2024, 1, 1)
    deals = spark.createDataFrame([
        deal(1, "WON", start, utc(2024, 1, 3)), deal(2, "LOSE", start, utc(2024, 1, 3)), deal(3, "WON", start, utc(2023, 12, 30)),
        deal(4, "NEW", start), deal(5, None, utc(2024, 1, 10)), deal(6, "WON", start, utc(2024, 1, 6)),
        deal(7, "WON", start), deal(8, "WON", start, utc(2024, 1, 4), title="test"), deal(9, "WON", start, utc(2024, 1, 4), category=17),
    ], RAW_SCHEMAS["crm_deals"])
    got = [tuple(r) for r in time_to_win_curve(deals).orderBy("age_days").collect()]
    # Six deals count: one decided on day 0, two on day 2 and one on day 5; one open deal is 9 days old, the other new.
    assert [r[:4] for r in got] == [(0, 6, 1, 0), (2, 4, 1, 1), (5, 2, 1, 0)]
    assert [r[4] for r in got] == pytest.approx([5 / 6, 5 / 12, 5 / 24])
    assert [r[5] for r in got] == pytest.approx([1 / 6, 1 / 6 + 5 / 24, 1 / 6 + 5 / 24 + 5 / 24])


def test_win_curve_equals_brute_force(spark, data_dir):
    deals = spark.read.parquet(f"{data_dir}/odd/crm_deals.parquet").withColumns(
        {c: F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd") for c in ("date_create", "closedate")}).collect()
    newest = max(date.fromisoformat(d.date_create) for d in deals)
    ages = []
    for d in deals:
        if d.category_id == 0 and d.title is not None and not re.search(DEFAULT_RULES.test_title_pattern, d.title):
            decided = d.stage_id if d.stage_id in ("WON", "LOSE") else None
            if decided and d.closedate is None:
                continue
            end = date.fromisoformat(d.closedate) if decided else newest
            ages.append((max((end - date.fromisoformat(d.date_create)).days, 0), decided))
    open_share, won_share, want = 1.0, 0.0, []
    for age in sorted({a for a, decided in ages if decided}):
        at_risk, won, lost = sum(a >= age for a, _ in ages), ages.count((age, "WON")), ages.count((age, "LOSE"))
        won_share += open_share * won / at_risk
        open_share *= 1 - (won + lost) / at_risk
        want.append((age, at_risk, won, lost, open_share, won_share))
    got = [tuple(r) for r in jobs.time_to_win_curve(spark, f"{data_dir}/odd").orderBy("age_days").collect()]
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert all(math.isclose(a, b, abs_tol=1e-12) for x, y in zip(got, want) for a, b in zip(x[4:], y[4:]))
    assert all(r[4] + r[5] <= 1 + 1e-12 for r in got)


def test_unusual_days_of_a_channel(spark):
    first = date(2024, 1, 1)
    costs = [(first + timedelta(d), None, 10.0) for d in range(28)]
    costs += [(first + timedelta(d), None, c) for d, c in ((28, 20.0), (29, 20.01), (30, 5.0), (31, 4.99), (33, 10.0))]  # day 32 has no row
    costs += [(first + timedelta(20), "new", 500.0)]
    got = unusual_ad_spend(spark.createDataFrame(costs, "date date, channel string, total_cost double"))
    assert rows(got) == Counter([(first + timedelta(29), None, 20.01, 10.0), (first + timedelta(31), None, 4.99, 10.0),
                                 (first + timedelta(32), None, 0.0, 10.0)])


def test_campaigns_in_the_same_places(spark):
    place = "geoTargetConstants/{}".format
    stats = [(7, date(2024, 1, 1), place(1), 2_000_000), (7, date(2024, 1, 1), place(1), 2_000_000), (10, date(2024, 1, 1), place(1), 1_000_000),
             (7, date(2024, 1, 2), place(1), 5_000_000), (10, date(2024, 1, 2), place(2), 5_000_000), (9, date(2024, 1, 1), place(1), 0),
             (9, date(2024, 1, 1), None, 9), (7, date(2024, 1, 1), "unknown", 9)]
    frame = spark.createDataFrame(stats, "campaign_id long, segments_date date, segments_geo_target_most_specific_location string, metrics_cost_micros long")
    assert rows(campaign_place_overlap(frame)) == Counter([("7", "10", 1, 1, 4.0, 1.0)])


def test_pairs_of_campaigns_are_dealt_to_as_many_tasks_as_they_need(spark, monkeypatch, capsys):
    monkeypatch.setattr("leadflow.plans.ad_watch.PAIRS_PER_TASK", 100)
    frame = spark.range(21 * 5).selectExpr("id % 21 AS campaign_id", "date_add(date'2024-01-01', CAST(id / 21 AS INT)) AS segments_date",
                                           "'geoTargetConstants/1' AS segments_geo_target_most_specific_location", "1000000L AS metrics_cost_micros")
    overlap = campaign_place_overlap(frame)
    overlap.explain()
    assert ", 11), REPARTITION_BY_NUM" in capsys.readouterr().out  # 5 days with 210 pairs each
    assert rows(overlap) == Counter((str(a), str(b), 5, 1, 5.0, 5.0) for b in range(21) for a in range(b))


def test_late_changes_correct_stall_reports(spark, tmp_path):
    """A second delivery fills a gap, ends a stall and moves the log's time on."""
    incoming, root = tmp_path / "incoming", str(tmp_path / "store")
    incoming.mkdir()

    def deliver(name, changes):
        spark.createDataFrame(changes, LOG).coalesce(1).write.parquet(str(tmp_path / name))
        for file in (tmp_path / name).glob("*.parquet"):
            shutil.copy(file, incoming / f"{name}-{file.name}")
        stalled_deals_stream(spark, str(incoming), root, str(tmp_path / "progress")).awaitTermination()
        return rows(TableStore(spark, root).read(STALLS))

    day = lambda n, *time: utc(2024, 1, n, *time)
    first = deliver("first", [(1, 0, day(1), "NEW"), (1, 0, day(15), "CALL"), (2, 0, day(1), "C17:WON"), (3, 0, day(8), "NEW"), (4, 0, day(7), "A")])
    assert first == Counter([("1", "0", "NEW", date(2024, 1, 1), date(2024, 1, 15)), ("4", "0", "A", date(2024, 1, 7), None)])
    # Day 8 lies exactly a week after day 1 and before day 15, so deal 1 never stood still in between.
    second = deliver("second", [(1, 0, day(8), "VISIT"), (4, 17, day(7), "B"), (4, 17, day(16), "C"), (2, 0, day(1), "C17:WON")])
    assert second == Counter([("4", "17", "B", date(2024, 1, 7), date(2024, 1, 16)), ("3", "0", "NEW", date(2024, 1, 8), None)])


def test_versions_of_deals(spark, tmp_path):
    root, months = str(tmp_path), [date(2024, m, 1) for m in range(1, 5)]
    exports = [[(1, 0, "NEW"), (2, 0, None)], [(1, 0, "WON"), (2, 0, None), (3, 17, "A")], [(1, 0, "NEW"), (2, 5, None), (3, 17, "A")]]
    for day, export in zip(months, exports):
        merge_export(spark, root, day, spark.createDataFrame(export, "id long, category_id long, stage_id string"))
    want = Counter([("1", "0", "NEW", months[0], months[1]), ("1", "0", "WON", months[1], months[2]), ("1", "0", "NEW", months[2], None),
                    ("2", "0", None, months[0], months[2]), ("2", "5", None, months[2], None), ("3", "17", "A", months[1], None)])
    assert rows(deal_versions(spark, root)) == want
    last = spark.createDataFrame(exports[-1], "id long, category_id long, stage_id string")
    merge_export(spark, root, months[2], last)  # merged again, it changes nothing
    assert rows(deal_versions(spark, root)) == want
    with pytest.raises(ValueError, match="too late"):
        merge_export(spark, root, months[0], last)


def test_contacts_without_a_deal_are_reported_once_their_day_is_over(spark, tmp_path):
    root = str(tmp_path / "store")
    (tmp_path / "contacts").mkdir()
    (tmp_path / "deals").mkdir()

    def deliver(name, contacts, deals):
        deals = [(n, title, 1, contact, 0, "NEW", at, None, source, 1.0) for n, title, contact, at, source in deals]
        for table, new, schema in (("contacts", contacts, "crm_contacts"), ("deals", deals, "crm_deals")):
            spark.createDataFrame(new, RAW_SCHEMAS[schema]).coalesce(1).write.parquet(str(tmp_path / name / table))
            for file in (tmp_path / name / table).glob("*.parquet"):
                shutil.copy(file, tmp_path / table / f"{name}-{file.name}")
        contact_follow_up_stream(spark, str(tmp_path / "contacts"), str(tmp_path / "deals"), root, str(tmp_path / "progress")).awaitTermination()
        return rows(contacts_to_call(TableStore(spark, root)))

    monday, tuesday = date(2024, 1, 1), date(2024, 1, 2)
    contacts = [(1, utc(2024, 1, 1, 9), None), (1, utc(2024, 1, 1, 9), None), (2, utc(2024, 1, 1, 23), None), (3, utc(2024, 1, 2), None)]
    assert deliver("first", contacts, [(1, "Bath", 1, utc(2024, 1, 1, 8), "WEB"), (2, "Bath", 2, utc(2024, 1, 1, 8), "UC_YPDXY6")]) == Counter()
    assert deliver("second", [], [(3, "Roof", 9, utc(2024, 1, 2), "WEB"), (4, "Roof", 2, utc(2024, 1, 2), None)]) == Counter([("2", monday)])
    assert deliver("third", [(4, utc(2024, 1, 4), None)], [(5, "Late", 2, utc(2024, 1, 1, 7), "WEB"), (6, "Roof", 8, utc(2024, 1, 3), "WEB")]) == Counter([("3", tuesday)])
    found = TableStore(spark, root).read(FOLLOW_UPS).select("contact_id", "date_create_contact", "deals")
    assert rows(found) == Counter([("1", monday, 1), ("2", monday, 1), ("3", tuesday, 0), ("4", date(2024, 1, 4), 0)])
