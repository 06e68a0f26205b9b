"""Staging, returns and mart against their DuckDB statements, on real tables."""

from __future__ import annotations

import pytest

from marketlens.operators.returns import returns_with_previous
from marketlens.plans import transform as T
from tests.helpers import assert_frames_match, assert_matches_sql

CASES = [
    ("staged", T.STAGED_PRICES_QUERY_SQL, ["id"]),
    ("returns", T.RETURNS_MODEL_SQL, ["id"]),
    ("price_returns_job", T.PRICE_RETURNS_SQL, ["id"]),
    ("rolling_indicators_job", T.ROLLING_INDICATORS_SQL, ["id"]),
    ("risk_labels_job", T.RISK_LABELS_SQL, ["id"]),
    ("mart", T.PERFORMANCE_MART_SQL, ["symbol"]),
    ("performance_leaderboard_job", T.PERFORMANCE_LEADERBOARD_SQL, ["position"]),
    ("mart_with_metadata_job", T.MART_WITH_METADATA_SQL, None),
    ("category_performance_job", T.CATEGORY_PERFORMANCE_SQL, ["category"]),
    ("parameterized_returns_job", T.PARAMETERIZED_RETURNS_SQL, ["id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_small(spark, small_dir, name, sql, key):
    assert_matches_sql(getattr(T, name)(spark, small_dir), sql, small_dir, key)


@pytest.mark.parametrize("name,sql,key", CASES[:2] + CASES[5:6], ids=["staged", "returns", "mart"])
def test_matches_sql_odd(spark, odd_dir, name, sql, key):
    assert_matches_sql(getattr(T, name)(spark, odd_dir), sql, odd_dir, key)


@pytest.mark.parametrize("slices", [7, 60])
def test_slicing_does_not_matter(spark, mid_dir, slices):
    staged = T.staged(spark, mid_dir)
    whole = returns_with_previous(staged, slices=1).toPandas()
    sliced = returns_with_previous(staged, slices=slices).toPandas()
    assert_frames_match(sliced, whole, ["id"], rtol=1e-12, atol=1e-12)


def test_jobs_write_layers(spark, small_dir):
    out = T.returns_model_job(spark, small_dir)
    assert out.count() == T.returns(spark, small_dir).count()
    assert T.performance_mart_job(spark, small_dir).count() == T.mart(spark, small_dir).count()


def test_layers_as_sql_views(spark, small_dir, scratch_dir):
    from marketlens.plans.layers import LayerStore

    store = LayerStore(spark, scratch_dir)
    store.write("staging", T.staged(spark, small_dir))
    store.write("mart", T.mart(spark, small_dir))
    assert store.register_views("layer_") == ["layer_mart", "layer_staging"]
    n = spark.sql("SELECT count(*) AS n FROM layer_mart").first().n
    assert n == T.mart(spark, small_dir).count()
