"""Loading landed trade workbooks into the trade table of ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.schemas import LEDGER_TRADES, UNREADABLE_WORKBOOKS
from pricelens.session import work_path
from pricelens.sources.tables import read_table
from pricelens.sources.tablestore import append_rows, read_or_empty, stage
from pricelens.sources.workbooks import with_workbook_trades


def load_trade_workbooks(spark: SparkSession, workbooks: DataFrame, table_path: str, unreadable_path: str) -> DataFrame:
    """Append the trades that each upload of a ledger adds to the table at ``table_path``; returns them.

    Each upload holds the ledger's earlier rows and new ones.  The largest number of
    trades among a ledger's stored rows and earlier uploads is where an upload's new
    rows start, so all uploads are placed at once, without replaying them in turn.
    Later edits of loaded rows are ignored and identical trades are all kept.  Running
    it again appends nothing.

    Workbooks that can't be read are listed once at ``unreadable_path``.
    """
    parsed = stage(spark, with_workbook_trades(workbooks.select("workbook_id", "path", "symbol", "landed_at", "content")), "workbook-trades")
    reported = read_or_empty(spark, unreadable_path, UNREADABLE_WORKBOOKS)
    unreadable = parsed.where("trades is null").select("workbook_id", "path", "landed_at")
    append_rows(unreadable.join(reported, "workbook_id", "left_anti"), unreadable_path)

    stored = read_or_empty(spark, table_path, LEDGER_TRADES).groupBy("path").agg(F.max("seq").alias("stored"))
    # One row per upload: the trades themselves stay out of the window's shuffle.
    earlier = Window.partitionBy("path").orderBy("landed_at", "workbook_id").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parsed.where("trades is not null").select("workbook_id", "path", "landed_at", F.size("trades").cast("long").alias("n"))
    starts = sizes.withColumn("reach", F.max("n").over(earlier)).join(stored, "path", "left")
    starts = starts.select("workbook_id", "n", F.greatest(F.coalesce("reach", F.lit(0)), F.coalesce("stored", F.lit(0))).alias("start")).where("n > start")
    added = parsed.join(starts, "workbook_id").select("path", "symbol", "workbook_id", "start", F.explode("trades").alias("t")).where("t.seq > start")
    rows = added.select("path", "t.seq", "symbol", "t.traded_at", "t.type", "t.amount", "t.price", "t.fee", "workbook_id")
    rows = stage(spark, rows, "new-ledger-trades")
    append_rows(rows, table_path)
    return rows


def trade_workbooks_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed workbooks into a new trade table in the shared folder; the rows appended."""
    table = work_path(spark, "ledger-trades")
    return load_trade_workbooks(spark, read_table(spark, data_dir, "workbooks"), table, f"{table}-unreadable")
