"""Campaign-history rows: from scraped cells to typed, unique, enriched rows.

A landed row is ``(run_id, page_start, row_pos, cells)`` where ``cells`` are
the texts of one history-table row in order.  The steps follow the daily
loader:

1. squish every cell (Unicode whitespace runs to one space, trimmed);
2. skip rows under 11 cells;
3. parse the id; a row whose id is not an integer is rejected;
4. keep the first row of each id within a run, *before* other fields are
   checked, so a malformed first row hides a later valid one;
5. type the other fields; any bad field rejects the row;
6. attach the type id by exact type name.

Arrival order is carried as ``(page_start, row_pos)``.  First-seen status is
an aggregate (minimum position per run and id) joined back on all four key
columns, so a hot id neither sorts in one task nor lands in one join
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trunkline.functions.parse import parse_bigint, parse_brl, parse_int, parse_timestamp
from trunkline.functions.text import WHITESPACE_CLASS, squish, squish_all
from trunkline.session import materialize

# Positions of the history-table cells, in order.
CELL_NAMES = (
    "campaign_id", "type_name", "name", "cost_center", "client", "registered_at",
    "file_rows", "sent", "blacklisted", "errors", "amount", "status",
)
# The same twelve columns as the portal's CSV export names them.
EXPORT_HEADER = (
    "id_campanha", "tipo", "nome", "centro_custo", "cliente", "registro",
    "arquivo", "envios", "blacklist", "erros", "valor", "status",
)
MIN_CELLS = 11
DEFAULT_STATUS = "Finalizada"
# Fields checked when typing a row, in the order a rejection names them.
CHECKED_FIELDS = ("campaign_id", "registered_at", "file_rows", "sent", "blacklisted", "errors", "amount")

ROW_KEYS = ("run_id", "page_start", "row_pos")
CAMPAIGN_COLUMNS = (
    "campaign_id", "type_id", "name", "cost_center", "client", "registered_at",
    "file_rows", "sent", "blacklisted", "errors", "amount", "status",
)


def cell(i: int, cells: str = "cells") -> Column:
    """The i-th cell (0-based), NULL past the end."""
    return F.get(F.col(cells), i)


def squished_cell(i: int, cells: str = "cells") -> Column:
    """The i-th cell (0-based) with whitespace squished, NULL past the end.

    Squishing one cell at a time keeps each cell's regex work to one pass
    however many fields refer to the row's cells.
    """
    return squish(cell(i, cells))


def squish_cells(rows: DataFrame, cells: str = "cells") -> DataFrame:
    return rows.withColumn(cells, squish_all(cells))


def full_width(rows: DataFrame, cells: str = "cells") -> DataFrame:
    """Rows with at least 11 cells; empty strings count as cells."""
    return rows.where(F.size(cells) >= MIN_CELLS)


def named_cells(rows: DataFrame, cells: str = "cells") -> DataFrame:
    """Cells 1 to 12 as named text columns; ``status`` is NULL for 11 cells."""
    keep = [c for c in rows.columns if c != cells]
    return rows.select(*keep, *[cell(i, cells).alias(n) for i, n in enumerate(CELL_NAMES)])


def status_with_default(cells: str = "cells", default: str = DEFAULT_STATUS) -> Column:
    """The 12th cell when present, even if empty; the default when absent."""
    return F.coalesce(cell(11, cells), F.lit(default))


def with_typed_fields(rows: DataFrame, cells: str = "cells") -> DataFrame:
    """Add typed columns and ``reject_reason`` (first bad field, else NULL),
    and squish ``cells``.

    Expects raw cells; every field squishes its own cell.  The fields come out
    of a one-element array, so that later filters on them do not make Spark
    parse them again.
    """
    keep = [x for x in rows.columns if x != cells]
    fields = F.struct(
        squish_all(cells).alias(cells),
        parse_bigint(squished_cell(0, cells)).alias("campaign_id"),
        squished_cell(1, cells).alias("type_name"),
        squished_cell(2, cells).alias("name"),
        squished_cell(3, cells).alias("cost_center"),
        squished_cell(4, cells).alias("client"),
        parse_timestamp(squished_cell(5, cells)).alias("registered_at"),
        parse_int(squished_cell(6, cells)).alias("file_rows"),
        parse_int(squished_cell(7, cells)).alias("sent"),
        parse_int(squished_cell(8, cells)).alias("blacklisted"),
        parse_int(squished_cell(9, cells)).alias("errors"),
        parse_brl(squished_cell(10, cells)).alias("amount"),
        F.coalesce(squished_cell(11, cells), F.lit(DEFAULT_STATUS)).alias("status"),
    )
    typed = rows.select(*keep, F.inline(F.array(fields)))
    reason: Column = F.lit(None).cast("string")
    for name in reversed(CHECKED_FIELDS):
        reason = F.when(F.col(name).isNull(), F.lit(name)).otherwise(reason)
    return typed.withColumn("reject_reason", reason)


def with_tie_breaker(rows: DataFrame, cells: str = "cells") -> DataFrame:
    """Add ``_tie``, a hash of the cells that orders rows landed at the same
    position, so the same one of them counts as first in every run."""
    return rows.withColumn("_tie", F.xxhash64(cells))


def first_seen_positions(idrows: DataFrame) -> DataFrame:
    """One row per run and id with the position of its first row.

    ``idrows`` must carry ``run_id, campaign_id, page_start, row_pos, _tie``
    with a non-NULL ``campaign_id``.
    """
    agg = idrows.groupBy("run_id", "campaign_id").agg(
        F.min(F.struct("page_start", "row_pos", "_tie")).alias("f")
    )
    return agg.select("run_id", "campaign_id", "f.page_start", "f.row_pos")


def classify_rows(rows: DataFrame, cells: str = "cells") -> DataFrame:
    """Landed rows with typed columns, ``reject_reason`` and their ``outcome``:
    ``too_short``, ``bad_id``, ``duplicate``, ``rejected`` or ``accepted``.

    Rows are typed in one pass and materialised with a row number.  The first
    row of each id is found from narrow keys, so neither cells nor a hot id's
    rows are sorted; of exact copies of a row, one is first and the others are
    duplicates.
    """
    typed = materialize(with_typed_fields(with_tie_breaker(rows, cells), cells).withColumn("_row", F.monotonically_increasing_id()))
    has_id = (F.size(cells) >= MIN_CELLS) & F.col("campaign_id").isNotNull()
    firsts = typed.where(has_id).groupBy("run_id", "campaign_id").agg(
        F.min(F.struct("page_start", "row_pos", "_tie", "_row")).alias("f")
    )
    flagged = typed.join(firsts.select(F.col("f._row").alias("_row"), F.lit(True).alias("_first")), "_row", "left")
    outcome = (
        F.when(F.size(cells) < MIN_CELLS, "too_short")
        .when(F.col("campaign_id").isNull(), "bad_id")
        .when(F.col("_first").isNull(), "duplicate")
        .when(F.col("reject_reason").isNotNull(), "rejected")
        .otherwise("accepted")
    )
    return flagged.withColumn("outcome", outcome).drop("_row", "_tie", "_first")


def quarantined(classified: DataFrame) -> DataFrame:
    """Rows that a load rejects, with the first failing field: a bad id or any other."""
    return classified.where(F.col("outcome").isin("bad_id", "rejected")).select(*ROW_KEYS, "reject_reason", "cells")


def type_dictionary(types: DataFrame) -> DataFrame:
    """One id per type name trimmed at both ends; the highest id wins."""
    trimmed = F.regexp_replace("type_name", f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")
    return types.groupBy(trimmed.alias("type_name")).agg(F.max("type_id").alias("type_id"))


def lookup_type_ids(rows: DataFrame, types: DataFrame) -> DataFrame:
    """Attach ``type_id`` by exact, case-sensitive type name; unknown gives NULL."""
    dictionary = type_dictionary(types)
    return rows.join(dictionary, "type_name", "left")


def accepted_rows(rows: DataFrame, types: DataFrame, cells: str = "cells") -> DataFrame:
    """Accepted rows as campaign records, typed and enriched, with their keys."""
    classified = classify_rows(rows, cells).where(F.col("outcome") == "accepted")
    extra = [c for c in ("landed_at",) if c in rows.columns]
    enriched = lookup_type_ids(classified, types)
    return enriched.select(*ROW_KEYS, *extra, *CAMPAIGN_COLUMNS)


def load_audit(rows: DataFrame, cells: str = "cells") -> DataFrame:
    """Per run: raw rows split into too short, bad id, duplicate, rejected, accepted."""
    kinds = ("too_short", "bad_id", "duplicate", "rejected", "accepted")
    return classify_rows(rows, cells).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.when(F.col("outcome") == kind, 1)).alias(kind) for kind in kinds]
    )


def first_rows_per_run(rows: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of each run by ``page_start, row_pos``.

    Pages are counted first; only the page in which the limit falls, and those
    before it, are kept, and rows are numbered within their page.  So no task
    sorts more than a page, however long the run.
    """
    pages = rows.groupBy("run_id", "page_start").count()
    earlier = Window.partitionBy("run_id").orderBy("page_start").rowsBetween(Window.unboundedPreceding, -1)
    pages = pages.withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).where(F.col("_before") < n)
    place = F.row_number().over(Window.partitionBy("run_id", "page_start").orderBy("row_pos"))
    numbered = rows.join(pages.drop("count"), ["run_id", "page_start"]).withColumn("_place", F.col("_before") + place)
    return numbered.where(F.col("_place") <= n).select(rows.columns)
