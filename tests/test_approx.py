import duckdb
import pytest

from tickerlens.plans import approx


def _duck(sql, source):
    con = duckdb.connect()
    for t in ("quotes", "listings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_distinct_tickers_within_five_percent(spark, data_root, scale):
    source = f"{data_root}/{scale}"
    exact = dict(_duck("SELECT year(date), count(DISTINCT ticker) FROM quotes WHERE date IS NOT NULL GROUP BY 1", source))
    got = {r.year: r.tickers for r in approx.approx_active_tickers_by_year(spark, source).collect()}
    assert set(got) == set(exact)
    for y, n in exact.items():
        assert abs(got[y] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_volume_leaders_bounds(spark, data_root, scale):
    source = f"{data_root}/{scale}"
    exact = {
        (y, t): s
        for y, t, s in _duck(
            """SELECT year(date), ticker, sum(volume) / sum(sum(volume)) OVER (PARTITION BY year(date))
               FROM quotes WHERE date IS NOT NULL AND volume IS NOT NULL GROUP BY 1, 2""",
            source,
        )
    }
    got = {(r.year, r.ticker): r.share_estimate for r in approx.approx_volume_leaders(spark, source).collect()}
    for key, share in exact.items():
        if share >= 0.01:
            assert key in got
        if share < 0.005:
            assert key not in got
    for key, est in got.items():
        assert abs(est - float(exact[key])) <= 0.001


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_quartiles_are_actual_returns_near_exact_ranks(spark, data_root, scale):
    from tickerlens.operators import calendar as cal
    from tickerlens.operators.companies import known_sectors
    from tickerlens.plans.inputs import cleaned_companies, market_bounds, settled_quotes

    source = f"{data_root}/{scale}"
    returns = cal.market_returns(settled_quotes(spark, source), market_bounds(spark, source, "year"), "year")
    rows = returns.join(known_sectors(cleaned_companies(spark, source)), "ticker").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.sector, r.year), []).append(r.pct)
    got = approx.approx_sector_return_quantiles(spark, source).collect()
    assert len(got) == len(groups) > 0
    for r in got:
        values = sorted(groups[(r.sector, r.year)])
        assert r.n == len(values)
        assert r.q1 <= r.median <= r.q3
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert v in values
            target = p * len(values)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(values))
