import pytest

from tests.helpers import assert_matches
from trunkline.plans import campaigns as cj

CASES = [
    (cj.squish, cj.SQUISHED_CELLS_SQL),
    (cj.min_width_filter, cj.WIDE_ROWS_SQL),
    (cj.cells_to_columns, cj.NAMED_CELLS_SQL),
    (cj.status_default, cj.ROW_STATUS_SQL),
    (cj.parse_int, cj.PARSED_INTEGERS_SQL),
    (cj.parse_brl, cj.PARSED_AMOUNTS_SQL),
    (cj.parse_timestamp, cj.PARSED_TIMES_SQL),
    (cj.typed_campaigns, cj.TYPED_ROWS_SQL),
    (cj.campaign_rejects, cj.REJECTED_ROWS_SQL),
    (cj.first_seen_dedup, cj.FIRST_ROWS_SQL),
    (cj.type_dictionary, cj.TYPE_DICTIONARY_SQL),
    (cj.campaign_type_lookup, cj.TYPE_LOOKUP_SQL),
    (cj.campaign_load_audit, cj.LOAD_AUDIT_SQL),
    (cj.history_row_cap, cj.CAPPED_ROWS_SQL),
    (cj.latest_campaigns, cj.LATEST_CAMPAIGNS_SQL),
    (cj.history_period_filter, cj.PERIOD_CAMPAIGNS_SQL),
    (cj.campaign_cells_load, cj.CELLS_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_campaign_job_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_matches(job(spark, tables), tables, sql)
