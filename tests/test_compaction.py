"""Lakes of many small files rewritten with one sorted file a year."""

import datetime as dt

from pyspark.sql import functions as F

from pricelens.sources.compaction import compact_lake, compaction_report


def test_one_sorted_file_a_year(spark, scratch):
    rows = [(s, dt.date(y, 1, 1) + dt.timedelta(days=i), float(i), y) for s in ("B", "^A", "C") for y in (2022, 2023, 2024) for i in range(40)]
    bars = spark.createDataFrame(rows, "symbol string, price_date date, open_price_usd double, year int")
    lake, target = f"{scratch}/lake", f"{scratch}/compact"
    for part in (bars.where("year < 2024").repartition(5), bars.where("year = 2022 and symbol = 'C'").coalesce(1), bars.where("year = 2024").coalesce(1)):
        part.write.mode("append").partitionBy("year").parquet(lake)
    stored = sorted(spark.read.parquet(lake).collect())

    assert compact_lake(spark, lake, target) == target
    report = {r.year: tuple(r)[1:] for r in compaction_report(spark, lake, target).collect()}
    assert report == {2022: (6, 1, 160, 120), 2023: (5, 1, 120, 120), 2024: (1, 1, 120, 120)}
    compact = spark.read.parquet(target)
    assert sorted(tuple(r) for r in compact.collect()) == sorted(rows)
    assert sorted(spark.read.parquet(lake).collect()) == stored
    in_file_order = compact.select("year", "symbol", "price_date", F.col("_metadata.row_index").alias("i")).orderBy("year", "i").collect()
    assert [tuple(r)[:3] for r in in_file_order] == sorted(tuple(r)[:3] for r in in_file_order)

    # A compact lake stays as it is, and nothing is written.
    files = sorted(compact.inputFiles())
    assert compact_lake(spark, target, f"{scratch}/again") == target
    assert sorted(spark.read.parquet(target).inputFiles()) == files
