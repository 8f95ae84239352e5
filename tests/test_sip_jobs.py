import pytest

from tests.helpers import assert_matches
from trunkline.plans import sip

CASES = [
    (sip.sip_monitor, sip.FLAGGED_ROUTES_SQL),
    (sip.route_summary, sip.ROUTE_SUMMARY_SQL),
    (sip.low_asr_routes, sip.LOW_ASR_ROUTES_SQL),
    (sip.route_totals, sip.ROUTE_TOTALS_SQL),
    (sip.route_answered, sip.ROUTE_ANSWERED_SQL),
    (sip.route_asr, sip.ROUTE_ASR_SQL),
    (sip.rank_flagged_routes, sip.RANKED_FLAGGED_ROUTES_SQL),
    (sip.sip_code_counts, sip.CODE_COUNTS_SQL),
    (sip.code_counts_with_total, sip.CODE_COUNTS_WITH_TOTAL_SQL),
    (sip.sip_code_share, sip.CODE_SHARE_SQL),
    (sip.rank_route_codes, sip.RANKED_CODES_SQL),
    (sip.flagged_route_codes, sip.FLAGGED_ROUTE_CODES_SQL),
    (sip.sip_mix_text, sip.MIX_TEXT_SQL),
    (sip.format_percent, sip.PERCENT_TEXT_SQL),
    (sip.sip_monitor_daily, sip.DAILY_ROUTE_QUALITY_SQL),
    (sip.route_asr_by_window, sip.WINDOWED_ROUTE_ASR_SQL),
    (sip.sip_period_counts, sip.DAILY_LABEL_COUNTS_SQL),
    (sip.drop_zero_counts, sip.NONZERO_COUNTS_SQL),
    (sip.extract_sip_code, sip.LABEL_CODES_SQL),
    (sip.alert_subject, sip.ALERT_SUBJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sip_job_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_matches(job(spark, tables), tables, sql)
