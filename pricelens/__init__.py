"""pricelens: market time-series analytics on Spark.

Raw price feeds, forecast pages and trade worksheets become typed tables; the
tables are merged into a year-partitioned Parquet lake in batch or with
Structured Streaming; reports (returns, candles, change histograms, large-move
gaps, sideways ranges, trade summaries) and regression forecasts are computed
for every symbol at once as composable DataFrame operators.
"""

__version__ = "0.1.0"
