"""Campaign jobs over landed cell rows (``campaign_rows``), the type table
(``campaign_types``) and the keyed campaign table (``campaigns``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trunkline.functions.parse import parse_bigint
from trunkline.functions.parse import parse_brl as brl_expr
from trunkline.functions.parse import parse_int as parse_int_expr
from trunkline.functions.parse import parse_timestamp as ts_expr
from trunkline.functions.text import squish as squish_expr
from trunkline.operators import campaigns as ops
from trunkline.operators.outliers import far_above
from trunkline.operators.upsert import latest_per_key
from trunkline.session import materialize, new_run_dir, read_table, table_path
from trunkline.sinks.snapshot import SnapshotTable

HISTORY_ROW_CAP = 10_000
LATEST_LIMIT = 100


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "campaign_rows")


def _wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-width rows with raw cells; fields squish the cells they use."""
    return ops.full_width(_rows(spark, tables_dir))


def squish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of every landed row with its whitespace normalised."""
    rows = _rows(spark, tables_dir)
    cells = rows.select(*ops.ROW_KEYS, F.posexplode("cells").alias("cell_pos", "raw"))
    return cells.select(*ops.ROW_KEYS, "cell_pos", squish_expr("raw").alias("value"))


def min_width_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows wide enough to be history rows (11 cells or more)."""
    rows = ops.full_width(_rows(spark, tables_dir))
    return rows.select(*ops.ROW_KEYS, F.size("cells").alias("n_cells"))


def cells_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve named cells of each full-width row, text as landed."""
    rows = ops.full_width(_rows(spark, tables_dir)).select(*ops.ROW_KEYS, "cells")
    return ops.named_cells(rows)


def status_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of each full-width row: the 12th cell, or ``Finalizada`` when absent."""
    rows = _wide(spark, tables_dir)
    status = F.coalesce(ops.squished_cell(11), F.lit(ops.DEFAULT_STATUS))
    return rows.select(*ops.ROW_KEYS, status.alias("status"))


def parse_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strictly parsed id and four counters of each full-width row."""
    rows = _wide(spark, tables_dir)
    c = ops.squished_cell
    return rows.select(
        *ops.ROW_KEYS,
        parse_bigint(c(0)).alias("campaign_id"),
        parse_int_expr(c(6)).alias("file_rows"),
        parse_int_expr(c(7)).alias("sent"),
        parse_int_expr(c(8)).alias("blacklisted"),
        parse_int_expr(c(9)).alias("errors"),
    )


def parse_brl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money amounts of each full-width row, in Brazilian notation."""
    rows = _wide(spark, tables_dir)
    return rows.select(*ops.ROW_KEYS, ops.squished_cell(10).alias("amount_text"), brl_expr(ops.squished_cell(10)).alias("amount"))


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration times of each full-width row, in either accepted shape."""
    rows = _wide(spark, tables_dir)
    return rows.select(
        *ops.ROW_KEYS, ops.squished_cell(5).alias("registered_text"), ts_expr(ops.squished_cell(5)).alias("registered_at")
    )


def typed_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-width rows whose every field types, without de-duplication."""
    typed = ops.with_typed_fields(_wide(spark, tables_dir))
    return typed.where(F.col("reject_reason").isNull()).select(
        *ops.ROW_KEYS, "campaign_id", "type_name", "name", "cost_center", "client", "registered_at",
        "file_rows", "sent", "blacklisted", "errors", "amount", "status",
    )


def campaign_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-width rows that fail typing, with their cells and first bad field."""
    typed = ops.with_typed_fields(_wide(spark, tables_dir))
    return typed.where(F.col("reject_reason").isNotNull()).select(*ops.ROW_KEYS, "reject_reason", "cells")


def first_seen_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first row of each campaign id within each run."""
    rows = _wide(spark, tables_dir)
    idrows = ops.with_tie_breaker(rows).select(
        *ops.ROW_KEYS, "_tie", parse_bigint(ops.squished_cell(0)).alias("campaign_id")
    ).where(F.col("campaign_id").isNotNull())
    return ops.first_seen_positions(idrows).select("run_id", "campaign_id", "page_start", "row_pos")


def type_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type name (trimmed) to id; the highest id wins a repeated name."""
    return ops.type_dictionary(read_table(spark, tables_dir, "campaign_types")).select("type_name", "type_id")


def campaign_type_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type id of each full-width row by exact type name, NULL when unknown."""
    rows = _wide(spark, tables_dir).select(*ops.ROW_KEYS, ops.squished_cell(1).alias("type_name"))
    types = read_table(spark, tables_dir, "campaign_types")
    return ops.lookup_type_ids(rows, types).select(*ops.ROW_KEYS, "type_name", "type_id")


def campaign_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, raw rows split by outcome; the parts add up to the rows."""
    return ops.load_audit(_rows(spark, tables_dir)).select(
        "run_id", "rows", "too_short", "bad_id", "duplicate", "rejected", "accepted"
    )


def history_row_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 10,000 raw rows of each run, as the history export requests."""
    rows = _rows(spark, tables_dir).select(*ops.ROW_KEYS)
    return ops.first_rows_per_run(rows, HISTORY_ROW_CAP)


def latest_campaigns(spark: SparkSession, tables_dir: str, n: int = LATEST_LIMIT) -> DataFrame:
    """The ``n`` most recently registered campaigns, newest first, numbered."""
    order = [F.col("registered_at").desc(), F.col("campaign_id").desc()]
    top = read_table(spark, tables_dir, "campaigns").orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def history_period_filter(
    spark: SparkSession,
    tables_dir: str,
    first_day: str = "2026-03-10 00:00",
    last_day: str = "2026-03-16 23:59",
) -> DataFrame:
    """Campaigns registered from ``first_day`` to ``last_day``, both given to
    the minute and the last minute included."""
    lo = F.lit(first_day).cast("timestamp_ntz")
    hi = F.lit(last_day).cast("timestamp_ntz") + F.expr("INTERVAL 1 MINUTE")
    campaigns = read_table(spark, tables_dir, "campaigns")
    return campaigns.where((F.col("registered_at") >= lo) & (F.col("registered_at") < hi))


# ---------------------------------------------------------------------------
# Loads into the keyed table.


def cells_load_updates(classified: DataFrame, types: DataFrame) -> DataFrame:
    """Accepted rows of all runs collapsed to one row per id, the latest run
    (by ``landed_at``, then ``run_id``) winning, with its order key.

    ``classified`` is the output of ``operators.campaigns.classify_rows``.
    """
    accepted = ops.lookup_type_ids(classified.where(F.col("outcome") == "accepted"), types)
    stamped = accepted.withColumn("_applied_at", F.col("landed_at")).withColumn("_applied_run", F.col("run_id"))
    cols = [*ops.CAMPAIGN_COLUMNS, "_applied_at", "_applied_run"]
    return latest_per_key(stamped.select(*cols), "campaign_id", ["_applied_at", "_applied_run"])


def apply_cells_load(spark: SparkSession, table: SnapshotTable, classified: DataFrame, types: DataFrame,
                     note: str = "") -> int:
    """Merge the accepted rows of every classified run into ``table`` as one new snapshot."""
    return table.upsert(cells_load_updates(classified, types), ops.CAMPAIGN_COLUMNS[1:], note)


def campaign_cells_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every landed run of cells into a fresh snapshot of ``campaigns``.

    Rejected rows are written to a quarantine table and accepted counts per
    run to a report table, next to the snapshot.  Returns the table after the
    load.
    """
    run_dir = out_dir or new_run_dir(spark, "campaign_cells_load")
    rows = _rows(spark, tables_dir)
    types = read_table(spark, tables_dir, "campaign_types")
    classified = materialize(ops.classify_rows(rows))
    ops.quarantined(classified).write.parquet(f"{run_dir}/rejects")
    report = classified.groupBy("run_id").agg(F.count(F.when(F.col("outcome") == "accepted", 1)).alias("accepted"))
    report.write.parquet(f"{run_dir}/report")
    table = SnapshotTable(spark, f"{run_dir}/campaigns", "campaign_id")
    table.adopt(table_path(tables_dir, "campaigns"))
    apply_cells_load(spark, table, classified, types, note="cells-load")
    return table.read().select(*ops.CAMPAIGN_COLUMNS)


def campaign_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the accepted batches of every run into ``campaigns`` as a new
    snapshot; the snapshot being read is never overwritten."""
    return campaign_cells_load(spark, tables_dir)


def campaign_load_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the load of all landed runs changes, per campaign with an accepted row.

    ``change`` is ``inserted``, ``updated`` (``changed`` lists the columns) or
    ``unchanged``; only the state after the last run counts.
    """
    classified = ops.classify_rows(_rows(spark, tables_dir))
    after = cells_load_updates(classified, read_table(spark, tables_dir, "campaign_types"))
    before = read_table(spark, tables_dir, "campaigns").select(
        F.col("campaign_id"), F.struct(*ops.CAMPAIGN_COLUMNS[1:]).alias("_before")
    )
    names = [
        F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in ops.CAMPAIGN_COLUMNS[1:]
    ]
    is_new = F.col("_before").isNull()
    changed = F.when(is_new, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*names)))
    compared = after.join(before, "campaign_id", "left").select("campaign_id", is_new.alias("_new"), changed.alias("changed"))
    change = F.when(F.col("_new"), "inserted").when(F.size("changed") > 0, "updated").otherwise("unchanged")
    return compared.select("campaign_id", change.alias("change"), "changed")


def campaign_error_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns with far more errors or blacklisted numbers than is usual for
    their client, a sign of bad contact lists."""
    results = read_table(spark, tables_dir, "campaign_results").where("file_rows <> 0")
    shares = results.select("campaign_id", "client", F.inline(F.array(*(
        F.struct(F.lit(kind).alias("kind"), (F.col(kind) / F.col("file_rows")).alias("share")) for kind in ("errors", "blacklisted")
    ))))
    found = far_above(shares, ["client", "kind"], "share")
    return found.select("campaign_id", "kind", "client", "share", F.col("usual").alias("usual_share"), "spread")


def campaign_cost_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent messages and amount per month and client, with the share of all
    the month's messages that its busiest client sent."""
    month = F.trunc("registered_at", "month").alias("month")
    clients = read_table(spark, tables_dir, "campaigns").groupBy(month, "client").agg(
        F.sum("sent").alias("sent"), F.sum("amount").cast("decimal(22,5)").alias("amount")
    )
    months = clients.groupBy("month").agg(
        (F.try_divide(F.max("sent"), F.sum("sent")) * F.lit(100.0)).alias("busiest_share")
    )
    return clients.join(months, "month").select("month", "client", "sent", "amount", "busiest_share")


# ---------------------------------------------------------------------------
# Equivalent DuckDB statements.

ERROR_OUTLIERS_SQL = """
WITH shares AS (
  SELECT campaign_id, 'errors' AS kind, client, errors / file_rows AS share FROM campaign_results WHERE file_rows <> 0
  UNION ALL SELECT campaign_id, 'blacklisted', client, blacklisted / file_rows FROM campaign_results WHERE file_rows <> 0),
usual AS (SELECT *, median(share) OVER (PARTITION BY client, kind) AS usual_share FROM shares),
spread AS (SELECT *, median(abs(share - usual_share)) OVER (PARTITION BY client, kind) AS spread FROM usual)
SELECT campaign_id, kind, client, share, usual_share, spread FROM spread
WHERE share - usual_share > 5 * spread AND share - usual_share > 0.05
"""
CLIENT_COSTS_SQL = """
WITH c AS (
  SELECT CAST(date_trunc('month', registered_at) AS DATE) AS month, client, CAST(sum(sent) AS BIGINT) AS sent,
         CAST(sum(amount) AS DECIMAL(22,5)) AS amount
  FROM campaigns GROUP BY 1, 2)
SELECT *, max(sent) OVER (PARTITION BY month) / nullif(sum(sent) OVER (PARTITION BY month), 0) * 100 AS busiest_share
FROM c
"""
_WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _squish_sql(c: str) -> str:
    return "regexp_replace(regexp_replace(" + c + ", '" + _WS + "+', ' ', 'g'), '^ | $', '', 'g')"


_INT = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS {t}) END"
_AMOUNT_TEXT = "replace(replace(trim(replace({c}, 'R$', '')), '.', ''), ',', '.')"
_AMOUNT = (
    "CASE WHEN regexp_full_match(" + _AMOUNT_TEXT + r", '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST("
    + _AMOUNT_TEXT + " AS DECIMAL(12,5)) END"
)
_TS = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')"
    " THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S')"
    " WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')"
    " THEN try_strptime({c}, '%d/%m/%Y %H:%M:%S') END"
)

_TYPED_CTE = f"""
sq AS (
  SELECT run_id, landed_at, page_start, row_pos, list_transform(cells, lambda x: {_squish_sql('x')}) AS cells,
         row_number() OVER () AS rid
  FROM campaign_rows),
wide AS (SELECT * FROM sq WHERE len(cells) >= 11),
typed AS (
  SELECT run_id, landed_at, page_start, row_pos, cells, rid,
         {_INT.format(c="cells[1]", t="BIGINT")} AS campaign_id,
         cells[2] AS type_name, cells[3] AS name, cells[4] AS cost_center, cells[5] AS client,
         CAST({_TS.format(c="cells[6]")} AS TIMESTAMP) AS registered_at,
         {_INT.format(c="cells[7]", t="INTEGER")} AS file_rows,
         {_INT.format(c="cells[8]", t="INTEGER")} AS sent,
         {_INT.format(c="cells[9]", t="INTEGER")} AS blacklisted,
         {_INT.format(c="cells[10]", t="INTEGER")} AS errors,
         {_AMOUNT.format(c="cells[11]")} AS amount,
         coalesce(cells[12], 'Finalizada') AS status
  FROM wide),
checked AS (
  SELECT *, CASE WHEN campaign_id IS NULL THEN 'campaign_id' WHEN registered_at IS NULL THEN 'registered_at'
                 WHEN file_rows IS NULL THEN 'file_rows' WHEN sent IS NULL THEN 'sent'
                 WHEN blacklisted IS NULL THEN 'blacklisted' WHEN errors IS NULL THEN 'errors'
                 WHEN amount IS NULL THEN 'amount' END AS reject_reason
  FROM typed),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, campaign_id ORDER BY page_start, row_pos, rid) AS seen
  FROM checked WHERE campaign_id IS NOT NULL),
dict AS (
  SELECT regexp_replace(type_name, '^{_WS}+|{_WS}+$', '', 'g') AS type_name, max(type_id) AS type_id
  FROM campaign_types GROUP BY 1)
"""

TYPED_ROWS_SQL = f"""
WITH {_TYPED_CTE}
SELECT run_id, page_start, row_pos, campaign_id, type_name, name, cost_center, client, registered_at,
       file_rows, sent, blacklisted, errors, amount, status
FROM checked WHERE reject_reason IS NULL
"""
REJECTED_ROWS_SQL = f"""
WITH {_TYPED_CTE}
SELECT run_id, page_start, row_pos, reject_reason, cells FROM checked WHERE reject_reason IS NOT NULL
"""
SQUISHED_CELLS_SQL = f"""
SELECT run_id, page_start, row_pos, CAST(i - 1 AS INTEGER) AS cell_pos,
       {_squish_sql('cells[i]')} AS value
FROM campaign_rows, range(1, len(cells) + 1) AS r(i)
"""
WIDE_ROWS_SQL = """
SELECT run_id, page_start, row_pos, CAST(len(cells) AS INTEGER) AS n_cells
FROM campaign_rows WHERE len(cells) >= 11
"""
NAMED_CELLS_SQL = """
SELECT run_id, page_start, row_pos, cells[1] AS campaign_id, cells[2] AS type_name, cells[3] AS name,
       cells[4] AS cost_center, cells[5] AS client, cells[6] AS registered_at, cells[7] AS file_rows,
       cells[8] AS sent, cells[9] AS blacklisted, cells[10] AS errors, cells[11] AS amount,
       cells[12] AS status
FROM campaign_rows WHERE len(cells) >= 11
"""
ROW_STATUS_SQL = f"WITH {_TYPED_CTE} SELECT run_id, page_start, row_pos, status FROM typed"
PARSED_INTEGERS_SQL = f"""
WITH {_TYPED_CTE}
SELECT run_id, page_start, row_pos, campaign_id, file_rows, sent, blacklisted, errors FROM typed
"""
PARSED_AMOUNTS_SQL = f"WITH {_TYPED_CTE} SELECT run_id, page_start, row_pos, cells[11] AS amount_text, amount FROM typed"
PARSED_TIMES_SQL = f"""
WITH {_TYPED_CTE}
SELECT run_id, page_start, row_pos, cells[6] AS registered_text, registered_at FROM typed
"""
FIRST_ROWS_SQL = f"WITH {_TYPED_CTE} SELECT run_id, campaign_id, page_start, row_pos FROM firsts WHERE seen = 1"
TYPE_DICTIONARY_SQL = f"WITH {_TYPED_CTE} SELECT type_name, type_id FROM dict"
TYPE_LOOKUP_SQL = f"""
WITH {_TYPED_CTE}
SELECT t.run_id, t.page_start, t.row_pos, t.type_name, d.type_id
FROM typed t LEFT JOIN dict d ON t.type_name = d.type_name
"""
LOAD_AUDIT_SQL = f"""
WITH {_TYPED_CTE},
outcomes AS (
  SELECT s.run_id,
         CASE WHEN len(s.cells) < 11 THEN 'too_short'
              WHEN c.campaign_id IS NULL THEN 'bad_id'
              WHEN f.seen > 1 THEN 'duplicate'
              WHEN c.reject_reason IS NOT NULL THEN 'rejected'
              ELSE 'accepted' END AS outcome
  FROM sq s
  LEFT JOIN checked c USING (rid)
  LEFT JOIN firsts f USING (rid))
SELECT run_id, count(*) AS rows,
       count(*) FILTER (WHERE outcome = 'too_short') AS too_short,
       count(*) FILTER (WHERE outcome = 'bad_id') AS bad_id,
       count(*) FILTER (WHERE outcome = 'duplicate') AS duplicate,
       count(*) FILTER (WHERE outcome = 'rejected') AS rejected,
       count(*) FILTER (WHERE outcome = 'accepted') AS accepted
FROM outcomes GROUP BY run_id
"""
CAPPED_ROWS_SQL = """
SELECT run_id, page_start, row_pos FROM campaign_rows
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY page_start, row_pos) <= 10000
"""
LATEST_CAMPAIGNS_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY registered_at DESC, campaign_id DESC) AS INTEGER) AS "position"
FROM campaigns ORDER BY registered_at DESC, campaign_id DESC LIMIT 100
"""
PERIOD_CAMPAIGNS_SQL = """
SELECT * FROM campaigns
WHERE registered_at >= TIMESTAMP '2026-03-10 00:00:00' AND registered_at < TIMESTAMP '2026-03-17 00:00:00'
"""
CELLS_LOAD_SQL = f"""
WITH {_TYPED_CTE},
accepted AS (
  SELECT f.*, d.type_id FROM firsts f LEFT JOIN dict d ON f.type_name = d.type_name
  WHERE f.seen = 1 AND f.reject_reason IS NULL),
latest AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY landed_at DESC, run_id DESC) = 1)
SELECT campaign_id, type_id, name, cost_center, client, registered_at, file_rows, sent, blacklisted,
       errors, amount, status
FROM campaigns WHERE campaign_id NOT IN (SELECT campaign_id FROM latest)
UNION ALL
SELECT campaign_id, type_id, name, cost_center, client, registered_at, file_rows, sent, blacklisted,
       errors, amount, status
FROM latest
"""


def jdbc_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The campaign history read table from the campaign and type tables.

    Deployments reading the service database use ``sources.tables.
    read_jdbc_table`` for both tables; here the lake copies are read.
    """
    from trunkline.sources.tables import campaign_read_view

    return campaign_read_view(read_table(spark, tables_dir, "campaigns"), read_table(spark, tables_dir, "campaign_types"))
