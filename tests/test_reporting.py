"""Raw-table tests and returns reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from marketlens.plans import reporting as R
from marketlens.plans.transform import returns
from tests.helpers import duck

CASES = [
    ("total_records", None),
    ("symbol_stats", ["symbol"]),
    ("check_not_null", ["column_name", "id"]),
    ("check_unique", ["unique_field"]),
    ("run_source_tests", ["test_name"]),
    ("quality_flag_summary", ["symbol"]),
    ("staging_duplicate_keys", ["symbol", "price_timestamp"]),
    ("layer_row_counts", ["layer"]),
    ("late_arrivals", ["id"]),
    ("latest_indicators", ["symbol"]),
    ("worst_drawdown", ["symbol"]),
    ("outlier_days", ["id"]),
    ("monthly_returns", ["symbol", "month"]),
    ("label_day_counts", ["symbol", "label_kind", "label"]),
    ("largest_moves", ["position"]),
    ("volume_surges", ["position"]),
    ("symbol_returns", ["id"]),
    ("trend_crossovers", ["id"]),
    ("regime_transitions", ["symbol", "from_regime", "to_regime"]),
    ("var_breaches", ["symbol"]),
    ("bollinger_bands", ["id"]),
]


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, name, key):
    from tests.helpers import assert_matches_sql

    data_dir = request.getfixturevalue(folder)
    job = getattr(R, f"{name}_job")
    sql = getattr(R, f"{name.upper()}_SQL")
    assert_matches_sql(job(spark, data_dir), sql, data_dir, key)


def test_symbol_stats_is_sorted(spark, small_dir):
    symbols = [r.symbol for r in R.symbol_stats_job(spark, small_dir).collect()]
    assert symbols == sorted(symbols)


def test_return_quantiles_within_rank_error(spark, small_dir):
    """Each reported percentile is one of the symbol's returns with rank within 1% of n."""
    got = {r.symbol: r for r in R.approx_return_quantiles_job(spark, small_dir).collect()}
    rets = returns(spark, small_dir).select("symbol", "log_return").toPandas()
    for symbol, group in rets.groupby("symbol"):
        values = group.log_return.dropna().to_numpy()
        n = len(values)
        row = got[symbol]
        assert row.n_returns == len(group)
        for q, name in [(0.01, "p01"), (0.05, "p05"), (0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            v = getattr(row, name)
            assert v in set(values)
            assert (values < v).sum() <= q * n + 0.01 * n
            assert (values <= v).sum() >= q * n - 0.01 * n


def test_layer_counts_match_models(spark, small_dir):
    counts = {r.layer: r.row_count for r in R.layer_row_counts_job(spark, small_dir).collect()}
    assert counts["returns"] == returns(spark, small_dir).count()
    con = duck(small_dir)
    assert counts["raw"] == con.execute("select count(*) from raw_prices").fetchone()[0]


def test_sliced_late_arrivals_match_sql(spark, mid_dir):
    from marketlens.operators import quality
    from tests.helpers import assert_matches_sql

    raw = spark.read.parquet(f"{mid_dir}/raw_prices.parquet")
    assert_matches_sql(quality.late_arrivals(raw, slices=16), R.LATE_ARRIVALS_SQL,
                       mid_dir, ["id"])


def test_sliced_series_gaps_match_sql(spark, mid_dir):
    from marketlens.operators.market import series_gaps
    from marketlens.plans import markets
    from tests.helpers import assert_matches_sql

    assert_matches_sql(series_gaps(R.staged(spark, mid_dir), slices=20),
                       markets.SERIES_GAPS_SQL, mid_dir, ["symbol"])
