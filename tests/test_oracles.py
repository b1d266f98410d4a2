"""Every query that SQL can state, against its DuckDB statement over the same tables."""

import os

import pytest

from compare import assert_same_rows
from podium.plans import awards, corrections, curate, dominance, entrypoints as ep, history, reconcile, reports
from podium.sources import crawl

ORACLES = {
    "medal_details": curate.MEDAL_DETAILS_SQL,
    "medal_table": curate.MEDAL_TABLE_SQL,
    "edition_standings": reports.EDITION_STANDINGS_SQL,
    "all_country_standings": reports.ALL_COUNTRY_STANDINGS_SQL,
    "country_standings": reports.COUNTRY_STANDINGS_SQL,
    "country_edition_share": reports.COUNTRY_EDITION_SHARE_SQL,
    "country_discipline_totals": reports.COUNTRY_DISCIPLINE_TOTALS_SQL,
    "country_discipline_share": reports.COUNTRY_DISCIPLINE_SHARE_SQL,
    "weakest_disciplines": reports.WEAKEST_DISCIPLINES_SQL,
    "edition_winners": reports.EDITION_WINNERS_SQL,
    "lineage_group_standings": reports.LINEAGE_GROUP_STANDINGS_SQL,
    "country_medal_totals_all_time": reports.COUNTRY_MEDAL_TOTALS_ALL_TIME_SQL,
    "gender_performance": reports.GENDER_PERFORMANCE_SQL,
    "gender_discipline_strength": reports.GENDER_DISCIPLINE_STRENGTH_SQL,
    "country_event_share": reports.COUNTRY_EVENT_SHARE_SQL,
    "dominance_shift": reports.DOMINANCE_SHIFT_SQL,
    "cumulative_country_medals": history.CUMULATIVE_COUNTRY_MEDALS_SQL,
    "country_first_medal": history.COUNTRY_FIRST_MEDAL_SQL,
    "discipline_medal_history": history.DISCIPLINE_MEDAL_HISTORY_SQL,
    "participant_medal_counts": history.PARTICIPANT_MEDAL_COUNTS_SQL,
    "discipline_dominance_by_decade": history.DISCIPLINE_DOMINANCE_BY_DECADE_SQL,
    "longest_medal_streaks": history.LONGEST_MEDAL_STREAKS_SQL,
    "longest_medal_droughts": history.LONGEST_MEDAL_DROUGHTS_SQL,
    "edition_id_standings": awards.EDITION_ID_STANDINGS_SQL,
    "edition_country_medals": awards.EDITION_COUNTRY_MEDALS_SQL,
    "event_podiums": awards.EVENT_PODIUMS_SQL,
    "host_country_results": awards.HOST_COUNTRY_RESULTS_SQL,
    "host_advantage": awards.HOST_ADVANTAGE_SQL,
    "head_to_head": awards.HEAD_TO_HEAD_SQL,
    "event_program_history": history.EVENT_PROGRAM_HISTORY_SQL,
    "weight_proof_standings": dominance.WEIGHT_PROOF_STANDINGS_SQL,
    "share_change_drivers": dominance.SHARE_CHANGE_DRIVERS_SQL,
    "explain_medal_mismatches": corrections.EXPLAIN_MEDAL_MISMATCHES_SQL,
    "repair_award_countries": corrections.REPAIR_AWARD_COUNTRIES_SQL,
    "check_discipline_counts": reconcile.CHECK_DISCIPLINE_COUNTS_SQL,
    "check_event_counts": reconcile.CHECK_EVENT_COUNTS_SQL,
    "check_counts_null_safe": reconcile.CHECK_COUNTS_NULL_SAFE_SQL,
    "check_medal_totals": reconcile.CHECK_MEDAL_TOTALS_SQL,
    "check_discipline_medal_totals": reconcile.CHECK_DISCIPLINE_MEDAL_TOTALS_SQL,
    "latest_page_fetch": crawl.LATEST_PAGE_FETCH_SQL,
    "crawl_fetch_report": crawl.CRAWL_FETCH_REPORT_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", sorted(ORACLES))
def test_query_matches_sql(spark, data_dir, folder, query):
    root = os.path.join(data_dir, folder)
    assert_same_rows(getattr(ep, query)(spark, root), root, ORACLES[query])
