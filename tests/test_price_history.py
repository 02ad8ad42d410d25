"""Price levels against every possible way to cut a series, and planted jumps."""

import datetime as dt
import itertools
import math
import random

import numpy as np

from procura.plans.price_history import contract_price_gaps, level_starts, price_jumps
from procura.sources.schemas import PO_HEADER, PO_ITEM


def best_by_trial(values):
    def cost(cuts):
        bounds = [0, *cuts, len(values)]
        return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + 0.1 for a, b in zip(bounds, bounds[1:]))

    places = range(1, len(values))
    allowed = [list(c) for n in range(len(values)) for c in itertools.combinations(places, n)
               if all(b - a >= 3 for a, b in itertools.pairwise([0, *c, len(values)]))]
    return min(allowed, key=lambda cuts: (round(cost(cuts), 9), len(cuts), cuts))


def test_levels_are_the_best_of_all_cuts():
    draw = random.Random(5)
    for n in [3, 5, 6, 7, 9, 11, 12] * 4:
        values = np.array([draw.choice([0.0, 0.1, 0.5, 1.0]) for _ in range(n)])
        assert level_starts(values) == best_by_trial(values), values
    assert level_starts(np.full(40, 0.3)) == []


def test_planted_jumps_are_found(spark):
    prices = {"jump": [2.0] * 5 + [3.0] * 4, "steady": [7.0] * 9, "peak": [2.0] * 4 + [2.6] + [2.0] * 4, "short": [1.0, 1.0, 9.0, 9.0]}
    items, headers = [], []
    for material, paid in prices.items():
        for n, price in enumerate(paid):
            doc = f"{material}{n}"
            headers.append({"source": "EP1", "doc_id": doc, "doc_type": "NB", "doc_date": dt.date(2024, n + 1, 9)})
            items += [{"source": "EP1", "doc_id": doc, "item_id": str(k), "material": material, "net_price": price,
                       "extracted_at": dt.datetime(2024, 1, 1)} for k in range(2)]

    def table(rows, schema):
        names = sorted(rows[0])
        types = {"net_price": "double", "doc_date": "date", "extracted_at": "timestamp"}
        made = spark.createDataFrame([tuple(r[c] for c in names) for r in rows], ", ".join(f"{c} {types.get(c, 'string')}" for c in names))
        return made.selectExpr(*[f"cast({f.name if f.name in names else 'null'} as {f.dataType.simpleString()}) as {f.name}" for f in schema])

    found = price_jumps(table(items + items[:3], PO_ITEM), table(headers, PO_HEADER)).collect()
    assert [(r.material, r.month, r.currency) for r in found] == [("jump", dt.date(2024, 6, 1), None)]
    assert math.isclose(found[0].old_price, 2) and math.isclose(found[0].new_price, 3) and math.isclose(found[0].change, 0.5)


def test_gaps_between_prices(spark):
    day = "timestamp '2024-01-01'"
    items = spark.sql(f"select * from values ('a'), ('b'), ('c') as t(pk)").selectExpr(
        "pk", "'v' vendor_id", "'m' material", "'p' plant_code", "'ZRA' doc_type", "cast(null as string) deleted",
        f"date({day}) valid_from", f"date({day} + interval 29 days) valid_to")
    periods = [("a", 3, 9), ("a", 5, 6), ("a", 10, 12), ("a", 20, 25), ("a", 20, 25), ("a", 27, 26), ("b", -5, 40)]
    prices = spark.createDataFrame(periods, "contract_pk string, f int, t int").selectExpr(
        "contract_pk", "'PB00' condition_type", "1 rate", "date_add(date'2023-12-31', f) valid_from", "date_add(date'2023-12-31', t) valid_to")
    found = sorted((r.pk, r.gap_from.day, r.gap_to.day, r.days, r.kind) for r in contract_price_gaps(items, prices).collect())
    assert found == [("a", 1, 2, 2, "start"), ("a", 13, 19, 7, "middle"), ("a", 26, 30, 5, "end"), ("c", 1, 30, 30, "none")]
