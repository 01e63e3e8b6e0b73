"""The monthly panel on made-up sales."""

import datetime as dt
import unicodedata

from brisa.functions.names import with_one_spelling
from brisa.plans import panel

PURCHASE = "purchase_id long, customer_id long, sold_at timestamp_ntz, brand string, channel string, state string, department string, price double, price_with_freight double, source_file string, sheet_row long"
BUYER = "customer_id long, segment string, source_file string, sheet_row long"


def test_one_spelling_moves_no_row(spark, capsys):
    names = [" São João ", unicodedata.normalize("NFD", "são joão"), "\t", None, "Centro"] * 3
    spelled = with_one_spelling(spark.createDataFrame([(n,) for n in names], "name string"), "name", "one")
    assert [r.one for r in spelled.collect()] == ["SÃO JOÃO", "SÃO JOÃO", None, None, "CENTRO"] * 3
    capsys.readouterr()
    spelled.explain()
    plan = capsys.readouterr().out
    assert "Project" in plan and "Exchange" not in plan and "Join" not in plan


def test_purchases_of_several_lines(spark):
    january, february = dt.datetime(2023, 1, 5), dt.datetime(2023, 2, 5)
    rows = [
        (1, 7, january, "a", "Mobil", "SP, Brasil", "x", 10.0, 12.0, "f", 1),
        (1, 7, january, "A ", "mobile", "SP", None, 5.0, None, "f", 2),
        (1, 8, january, "b", "Web", "SP", " ", None, 3.0, "f", 3),
        (2, None, january, "b", "Web", None, "x", 1.0, 1.0, "f", 4),
        (1, 7, february, "b", "Web", "SP", "x", 2.0, 2.0, "g", 1),
        (3, 7, None, "b", "Web", "SP", "x", 9.0, 9.0, "g", 2),
    ]
    buyers = spark.createDataFrame([(7, "Gold", "f", 2), (7, "Old", "f", 3), (8, "gold", "f", 4), (None, "None", "f", 1)], BUYER)
    found = panel.panel_frame(spark.createDataFrame(rows + rows[:2], PURCHASE), buyers).collect()
    first = {(r.dimension, r.value): tuple(r)[3:] for r in found if r.month == january.date().replace(day=1)}
    assert first == {
        ("total", None): (2, 2, 16.0, 2.0, None),
        ("brand", "A"): (1, 1, 15.0, 2.0, None), ("brand", "B"): (2, 1, 1.0, 0.0, None),
        ("channel", "MOBILE"): (1, 1, 15.0, 2.0, None), ("channel", "WEB"): (2, 1, 1.0, 0.0, None),
        ("state", "SP"): (1, 2, 15.0, 2.0, None), ("state", None): (1, 0, 1.0, 0.0, None),
        ("department", "X"): (2, 1, 11.0, 2.0, None), ("department", None): (1, 2, 5.0, 0.0, None),
        ("segment", "GOLD"): (1, 2, 15.0, 2.0, None), ("segment", None): (1, 0, 1.0, 0.0, None),
    }
    assert {r.value: r.previous_revenue for r in found if r.month.month == 2 and r.dimension == "brand"} == {"B": 1.0}
