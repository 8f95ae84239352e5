"""Live history exports and the campaign read table. Pages and rows are made up for the test."""

import csv
import datetime as dt
import os
from decimal import Decimal

import pytest
from trunkline.sources.tables import campaign_read_view


def test_read_table_names_types(spark):
    at = dt.datetime(2026, 3, 1)
    row = lambda cid, kind: (cid, kind, "n", "cc", "c", at, 1, 2, 3, 4, Decimal("1.5"), "done")
    campaigns = spark.createDataFrame([row(1, 5), row(2, None), row(3, 9), row(4, 6)], (
        "campaign_id bigint, type_id int, name string, cost_center string, client string, registered_at timestamp_ntz, "
        "file_rows int, sent int, blacklisted int, errors int, amount decimal(12,5), status string"))
    types = spark.createDataFrame([(5, " Promo "), (6, "Aviso"), (7, "Aviso")], "type_id int, type_name string")
    view = campaign_read_view(campaigns, types)
    assert {r["campaign_id"]: r["type_name"] for r in view.collect()} == {1: "Promo", 2: None, 3: None, 4: None}
    assert "status" not in view.columns and view.columns[1] == "type_name"
