import random

from cornerstat.operators.backtest import backtest


def planted(years, seed=1):
    """Made-up bouts in which the sign of ``a`` mostly decides and ``b`` is noise."""
    draw = random.Random(seed)
    out = []
    for year in years:
        for _ in range(200):
            a = draw.gauss(0, 1)
            out.append((year, int(a + draw.gauss(0, 0.3) > 0), a, draw.choice([None, 0.0, 5.0])))
    return out


def test_finds_a_signal_and_never_looks_ahead(spark):
    schema = "year int, label int, a double, b double"
    rows = [(1999, 0, 0.5, None), *planted((2000, 2001, 2002))]
    found = {r.year: r for r in backtest(spark.createDataFrame(rows, schema), ["a", "b"]).collect()}
    assert sorted(found) == [2001, 2002]  # before 2000 only one label is known
    assert found[2001].n_train == 201 and found[2001].n_test == 200
    assert all(r.accuracy > 0.85 and r.brier_score < 0.12 for r in found.values())
    turned = [(y, 1 - label if y == 2002 else label, a, b) for y, label, a, b in rows]
    again = {r.year: r for r in backtest(spark.createDataFrame(turned, schema), ["a", "b"]).collect()}
    assert abs(again[2001].brier_score - found[2001].brier_score) < 1e-12
    assert again[2002].accuracy < 0.15


def test_no_rows_give_no_years(spark):
    assert backtest(spark.createDataFrame([], "year int, label int, a double"), ["a"]).count() == 0
