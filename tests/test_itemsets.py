"""Frequent item sets against a plain-Python level-wise search."""

import math
from itertools import combinations

import pandas as pd
import pytest

from embertide.plans import retail


def apriori(baskets: list[frozenset], need: int) -> dict[tuple, int]:
    """Level-wise search; (k+1)-candidates join k-sets sharing a k-1 prefix."""
    counts: dict[tuple, int] = {}
    for b in baskets:
        for i in b:
            counts[(i,)] = counts.get((i,), 0) + 1
    level = {c: n for c, n in counts.items() if n >= need}
    found = dict(level)
    while level:
        ordered = sorted(level)
        candidates = set()
        for a, b in combinations(ordered, 2):
            if a[:-1] == b[:-1]:
                c = a + (b[-1],)
                if all(c[:i] + c[i + 1:] in level for i in range(len(c))):
                    candidates.add(c)
        level = {}
        for c in candidates:
            n = sum(1 for b in baskets if b.issuperset(c))
            if n >= need:
                level[c] = n
        found.update(level)
    return found


# The sf0.001 tables have two invoices sharing 31 codes at a minimum support
# of 2, so their answer holds over 2**31 sets; the larger tables are used.
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_frequent_itemsets_match_search(spark, data_root, tables):
    lines = pd.read_parquet(f"{data_root}/{tables}/invoice_lines.parquet")
    buys = lines[lines.InvoiceNo.str.match(r"^[0-9]") & (lines.Quantity > 0)]
    baskets = [frozenset(g.StockCode) for _, g in buys.groupby("InvoiceNo")]
    need = max(2, math.ceil(0.02 * len(baskets) - 1e-9))
    want = apriori(baskets, need)
    got = {tuple(r["items"]): r.invoices for r in retail.run_frequent_itemsets(spark, f"{data_root}/{tables}").collect()}
    assert got == want
    assert all(r.size == len(r["items"]) for r in retail.run_frequent_itemsets(spark, f"{data_root}/{tables}").collect())
