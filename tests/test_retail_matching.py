"""As-of matching of cancellations to earlier purchases, on hand-built lines."""

import datetime as dt

from embertide.plans.retail import cancellation_matching

T = dt.datetime


def test_cases(spark):
    # Made-up invoice lines for the test.
    rows = [
        ("100", "A", "x", 5, T(2023, 1, 1, 9), 1.0, 1.0, "UK"),
        ("101", "A", "x", 5, T(2023, 1, 3, 9), 1.0, 1.0, "UK"),
        ("102", "A", "x", 5, T(2023, 1, 3, 9), 1.0, 1.0, "UK"),
        ("C1", "A", "x", -1, T(2023, 1, 3, 9), 1.0, 1.0, "UK"),   # same instant: purchases count, largest wins
        ("C2", "A", "x", -1, T(2023, 1, 5, 9), 1.0, 1.0, "UK"),   # carried in from an earlier day
        ("C2", "A", "x", -1, T(2023, 1, 5, 9), 1.0, 1.0, "UK"),   # a repeated line repeats
        ("C3", "B", "x", -1, T(2023, 1, 5, 9), 1.0, 1.0, "UK"),   # no purchase of B
        ("200", "A", "x", 5, T(2023, 1, 6, 9), 1.0, 2.0, "UK"),   # another customer
        ("C4", "A", "x", -1, T(2023, 1, 6, 8), 1.0, 2.0, "UK"),   # purchase is later: no match
        ("C5", "A", "x", -1, T(2023, 1, 1, 9), 1.0, None, "UK"),  # no customer: not a matched line
    ]
    df = spark.createDataFrame(rows, "InvoiceNo string, StockCode string, Description string, Quantity long, "
                                     "InvoiceDate timestamp, UnitPrice double, CustomerID double, Country string")
    got = sorted((r.InvoiceNo, r.matched_invoice, r.matched_date) for r in cancellation_matching(df).collect())
    assert got == [
        ("C1", "102", T(2023, 1, 3, 9)),
        ("C2", "102", T(2023, 1, 3, 9)),
        ("C2", "102", T(2023, 1, 3, 9)),
        ("C3", None, None),
        ("C4", None, None),
    ]
