"""Forecast pages: the regex extraction against a DOM walk, cleaners, metrics."""

import datetime as dt
from decimal import Decimal
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions import cleaning as CL


class Cells(HTMLParser):
    """Brute-force check: walk the page and collect table cells and overview items."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cells, self.items = [], []
        self.t = self.r = self.c = -1
        self.cell = None
        self.div_stack = []
        self.item = None
        self.post = None
        self.in_post = False

    def handle_starttag(self, tag, attrs):
        cls = (dict(attrs).get("class") or "").split()
        if tag == "table":
            self.t += 1
            self.r = -1
        elif tag == "tr":
            self.r += 1
            self.c = -1
        elif tag in ("td", "th"):
            self.c += 1
            self.cell = [tag == "th", ""]
        elif tag == "div":
            self.div_stack.append(cls)
            if "overview-table__item" in cls:
                self.item = {"name": "", "value": ""}
                self.items.append(self.item)
        elif tag == "span" and "post-date" in cls and self.post is None:
            self.in_post = True
            self.post = ""

    def handle_endtag(self, tag):
        if tag in ("td", "th") and self.cell is not None:
            self.cells.append((self.t, self.r, self.c, self.cell[1].strip(), self.cell[0]))
            self.cell = None
        elif tag == "div" and self.div_stack:
            self.div_stack.pop()
        elif tag == "span":
            self.in_post = False

    def handle_data(self, data):
        if self.cell is not None:
            self.cell[1] += data
        if self.div_stack and self.item is not None:
            if "overview-table__item-name" in self.div_stack[-1]:
                self.item["name"] += data
            elif "overview-table__item-value" in self.div_stack[-1]:
                self.item["value"] += data
        if self.in_post:
            self.post += data


def test_cleaners(spark):
    # Made-up scraped values covering every cleaner.
    df = spark.createDataFrame([("$1,234.50", "-2.5%", "72 (Greed)", "17/30 (57%)", "$ 45,100 (3.2%)")],
                               "m string, p string, i string, g string, f string")
    r = df.select(CL.money(F.col("m")).alias("m"), CL.percent(F.col("p")).alias("p"),
                  CL.to_type(CL.digits_only(F.col("i")), T.LongType()).alias("i"),
                  CL.bracketed_percent(F.col("g")).alias("g"), CL.first_number(F.col("f")).alias("f")).first()
    assert (r.m, r.p, r.i, r.g, r.f) == (Decimal("1234.50"), Decimal("-2.50"), 72, "57", "45100")


def _page(overview, daily=True, post="March 5, 2025 4:07 PM"):
    """A made-up minimal forecast page."""
    items = "".join(
        f'<div class="overview-table__item"><div class="overview-table__item-name">Coin {k}</div>'
        f'<div class="overview-table__item-value"> {v} </div></div>' for k, v in overview)
    t0 = ("<table><tr><th>Date</th><th>Price</th><th>Change</th></tr>"
          "<tr><td>\n Mar 6, 2025 </td><td> $1,000.005 </td><td> +1.50% </td></tr>"
          "<tr><td> Mar 9, 2025 </td><td> $990 </td><td> n/a </td></tr></table>") if daily else ""
    span = f'<span class="meta post-date">{post}</span>' if post else ""
    return f"<html><body>{span}{items}{t0}</body></html>"


GOOD = [("Price", "$10.5"), ("Price Change 24h", "-1.25%"), ("Price Change 7d", "3%"),
        ("Market cap", "$1,000,000"), ("Circulating Supply", "21,000,000 CN"),
        ("Trading Volume", "$5,000"), ("All time high", "$69,000.12"), ("All time low", "$0.5"),
        ("Price Prediction 7d", "$11.20 (6.7%)"), ("Fear-Greed Index", "55 (Greed)"),
        ("Sentiment", "Bullish"), ("Volatility", "4.5%"), ("Green Days", "17/30 (57%)"),
        ("50-Day SMA", "$9"), ("200-Day SMA", "$8"), ("14-Day RSI", "61.234")]


def pages_frame(spark, htmls):
    t = dt.datetime(2025, 3, 6, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i + 1, "CN", "u", t + dt.timedelta(hours=i), h) for i, h in enumerate(htmls)],
                                 "page_id bigint, symbol string, url string, fetched_at timestamp, html string")
