"""Shape of the physical plans: JVM-only stages, pruned scans, no self-joins."""

import contextlib
import io
import os
import re

import pytest

from podium.plans import entrypoints as ep

PYTHON_STAGES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")

READ_ONLY = [
    "medal_details", "medal_table", "edition_standings", "country_standings", "all_country_standings",
    "country_edition_share", "country_discipline_totals", "country_discipline_share",
    "weakest_disciplines", "edition_winners", "lineage_group_standings",
    "country_medal_totals_all_time", "gender_performance", "gender_discipline_strength",
    "country_event_share", "dominance_shift", "cumulative_country_medals", "country_first_medal",
    "discipline_medal_history", "participant_medal_counts", "longest_medal_streaks",
    "longest_medal_droughts", "edition_id_standings", "edition_country_medals", "event_podiums",
    "host_country_results", "duplicate_award_rows", "unawarded_medals", "participant_name_variants",
    "unknown_country_codes", "edition_note_counts", "off_season_disciplines",
    "check_discipline_counts", "check_event_counts", "check_counts_null_safe", "check_medal_totals",
    "check_discipline_medal_totals", "approx_distinct_participants", "approx_country_participants",
    "latest_page_fetch", "crawl_fetch_report", "html_table_rows", "html_table_records", "extract_disciplines",
    "extract_countries", "extract_editions", "enrich_editions", "extract_edition_disciplines",
    "extract_medal_summary", "extract_events", "extract_discipline_summary", "extract_event_medals",
    "head_to_head", "event_program_history", "diagnose_raw_layer", "medal_share_forecast",
    "page_frontier", "page_lookup", "missing_pages", "crawl_changes_vs_raw",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("query", READ_ONLY)
def test_no_python_stage(spark, root, query):
    plan = plan_of(getattr(ep, query)(spark, root))
    assert not [s for s in PYTHON_STAGES if s in plan]


def test_medal_table_reads_only_needed_columns(spark, root):
    plan = plan_of(ep.medal_table(spark, root))
    assert "ReadSchema: struct<edition_id:bigint,discipline_id:string,event:string,medal:string,country:string>" in plan
    assert "PushedFilters: [IsNotNull(country)]" in plan


def test_focus_country_reports_have_no_self_join(spark, root):
    for query in ("country_standings", "country_edition_share", "country_discipline_share"):
        plan = plan_of(getattr(ep, query)(spark, root))
        scans = len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M))
        assert scans == 3, (query, scans)
        assert "SortMergeJoin" not in plan


def test_current_pages_filter_reaches_the_scan(spark, root):
    plan = plan_of(ep.latest_page_fetch(spark, root))
    assert "EqualTo(status,200)" in plan and "IsNotNull(html)" in plan


@pytest.mark.parametrize("query, scans", [("page_frontier", 1), ("enrich_editions", 1), ("page_lookup", 2), ("missing_pages", 2)])
def test_page_bodies_are_parsed_once(spark, root, query, scans):
    plan = plan_of(getattr(ep, query)(spark, root))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == scans
