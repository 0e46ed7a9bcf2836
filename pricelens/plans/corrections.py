"""Stored price tables with the values that later responses restate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.corrections import change_log, restated_prices
from pricelens.plans import ingest
from pricelens.session import work_path
from pricelens.sources.lake import COIN_VALUES, STOCK_VALUES
from pricelens.sources.tables import read_table


def correct_table(stored: DataFrame, incoming: DataFrame, values: list[str], follows: dict[str, str], path: str) -> DataFrame:
    """Write the corrected table to ``path`` and its change log to ``path``-changes; returns the log.

    Correcting the written table with the same rows changes nothing.
    """
    spark = stored.sparkSession
    # One write holds rows and changes, so both come from one comparison; readers of the table don't read the changes.
    restated_prices(stored, incoming, values, follows).write.parquet(path)
    written = spark.read.parquet(path)
    change_log(written).write.parquet(f"{path}-changes")
    return spark.read.parquet(f"{path}-changes")


def price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the stored coin and stock prices that a later response restates; one row per replaced value."""
    logs = []
    for source, incoming, values, follows in (
        ("coin_history", ingest.coin_chart_rows(spark, data_dir), COIN_VALUES, {}),
        ("stock_history", ingest.daily_bar_rows(spark, data_dir), STOCK_VALUES, {"adj_close_price_usd": "close_price_usd"}),
    ):
        log = correct_table(read_table(spark, data_dir, source), incoming, values, follows, work_path(spark, f"corrected-{source}"))
        logs.append(log.select(F.lit(source).alias("source"), *log.columns))
    return logs[0].union(logs[1])


def _changed(table: str, column: str, kind: str, new: str, condition: str = "TRUE") -> str:
    value = f"TRY_CAST(CAST(i.{new} AS VARCHAR) AS {kind})"
    return f"""SELECT '{table}' AS source, s.symbol, s.price_date, '{column}' AS column_name, CAST(s.{column} AS DOUBLE) AS old_value,
       CAST({value} AS DOUBLE) AS new_value, i.payload_id
FROM {table} s JOIN {table.split("_")[0]}_rows i ON i.symbol = s.symbol AND i.price_date = s.price_date AND i.fetched_at > s.loaded_at
WHERE {value} <> s.{column} AND {condition}"""


PRICE_CORRECTIONS_SQL = f"WITH coin_rows AS ({ingest.COIN_CHART_ROWS_SQL}), stock_rows AS ({ingest.DAILY_BAR_ROWS_SQL})\n" + "\nUNION ALL ".join(
    [_changed("coin_history", c, "DECIMAL(28,18)" if c == "open_price_usd" else "DECIMAL(38,18)", c) for c in COIN_VALUES]
    + [_changed("stock_history", c, "DECIMAL(30,2)" if c == "volume" else "DECIMAL(20,2)", c) for c in STOCK_VALUES if c != "adj_close_price_usd"]
    + [_changed("stock_history", "adj_close_price_usd", "DECIMAL(20,2)", "close_price_usd", "s.adj_close_price_usd = s.close_price_usd")]
)
