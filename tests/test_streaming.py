"""Streaming jobs: the final tables equal their batch counterparts, however the
input is split into arriving files, and a rerun adds nothing."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlens.operators.staging import stage_prices
from marketlens.plans import landing, transform
from marketlens.streaming import jobs as S
from tests.helpers import assert_frames_match


def _split_copy(src_dir, table, out_dir, parts, order_col, descending=False):
    """Copy ``table`` into ``out_dir`` as ``parts`` files in ``order_col`` order,
    so a file stream sees several arrivals; other tables are linked as they are."""
    data = pq.read_table(f"{src_dir}/{table}.parquet")
    data = data.sort_by([(order_col, "descending" if descending else "ascending")])
    target = f"{out_dir}/{table}.parquet"
    os.makedirs(target)
    step = -(-data.num_rows // parts)
    for k in range(parts):
        pq.write_table(data.slice(k * step, step), f"{target}/part-{k:03d}.parquet")
    for name in os.listdir(src_dir):
        if name != f"{table}.parquet" and not os.path.exists(f"{out_dir}/{name}"):
            os.symlink(f"{src_dir}/{name}", f"{out_dir}/{name}")


def _landed(spark, src, scratch, table, parts, order_col, descending=False, arrival=None):
    """``arrival`` gives the parts' places in the order of their file times."""
    data = os.path.join(scratch, "landed")
    os.makedirs(data, exist_ok=True)
    _split_copy(src, table, data, parts, order_col, descending)
    for part, place in enumerate(arrival or []):
        os.utime(f"{data}/{table}.parquet/part-{part:03d}.parquet", (1.7e9 + 60 * place,) * 2)
    return data


def _twice(job, spark, data, scratch):
    state = os.path.join(scratch, "state")
    first = job(spark, data, state_root=state, max_files_per_trigger=1).toPandas()
    again = job(spark, data, state_root=state, max_files_per_trigger=1).toPandas()
    assert len(first) == len(again)
    return first


def test_stream_stage_prices(spark, small_dir, scratch_dir):
    data = _landed(spark, small_dir, scratch_dir, "raw_prices", 4, "id")
    got = _twice(S.stream_stage_prices_job, spark, data, scratch_dir)
    expected = transform.staged(spark, small_dir).toPandas()
    assert_frames_match(got[list(expected.columns)], expected, ["id"])


@pytest.mark.parametrize("arrival", [(0, 1, 2, 3), (3, 2, 1, 0)])
def test_stream_dedup_ticks(spark, small_dir, scratch_dir, arrival):
    data = _landed(spark, small_dir, scratch_dir, "raw_prices", 4, "id", arrival=arrival)
    got = _twice(S.stream_dedup_ticks_job, spark, data, scratch_dir)
    staged = transform.staged(spark, small_dir)
    expected = (
        staged.groupBy("symbol", "price_timestamp")
        .agg(F.min_by(F.struct(*staged.columns), "id").alias("r"))
        .select("r.*")
        .toPandas()
    )
    assert_frames_match(got[list(expected.columns)], expected, ["id"])


def test_stream_running_metrics(spark, small_dir, scratch_dir):
    data = _landed(spark, small_dir, scratch_dir, "raw_prices", 3, "id", descending=True)
    got = _twice(S.stream_running_metrics_job, spark, data, scratch_dir)
    staged = transform.staged(spark, small_dir).toPandas().sort_values(["price_timestamp", "id"])
    for symbol, g in staged.groupby("symbol"):
        row = got[got.symbol == symbol].iloc[0]
        assert row.points == len(g)
        assert row.first_price == g.price_usd.iloc[0]
        assert row.last_price == g.price_usd.iloc[-1]
        assert row.peak_price == g.price_usd.max()
        assert row.last_timestamp == g.price_timestamp.iloc[-1]
    assert len(got) == staged.symbol.nunique()


@pytest.mark.parametrize("arrival", [(0, 1, 2, 3), (3, 2, 1, 0), (1, 0, 3, 2)])
def test_stream_late_quarantine(spark, small_dir, scratch_dir, arrival):
    data = _landed(spark, small_dir, scratch_dir, "raw_prices", 4, "id", arrival=arrival)
    got = _twice(S.stream_late_quarantine_job, spark, data, scratch_dir)
    raw = spark.read.parquet(f"{small_dir}/raw_prices.parquet").toPandas().sort_values("id")
    newest = raw["timestamp"].cummax().shift(1)
    late = raw[(newest - raw["timestamp"]).dt.total_seconds() > 86_400]
    assert sorted(got.id) == sorted(late.id)
    on_time = stage_prices(spark.read.parquet(f"{small_dir}/raw_prices.parquet")).where(~F.col("id").isin(late.id.tolist()))
    staged = S.staged_in_time(spark, os.path.join(scratch_dir, "state"))
    assert sorted(row.id for row in staged.collect()) == sorted(row.id for row in on_time.collect())


def test_stream_returns(spark, small_dir, scratch_dir):
    data = _landed(spark, small_dir, scratch_dir, "raw_prices", 4, "id")
    got = _twice(S.stream_returns_job, spark, data, scratch_dir)
    expected = transform.returns(spark, small_dir).toPandas()
    assert_frames_match(got, expected, ["id"])


# the second order brings the first files last
@pytest.mark.parametrize("arrival", [[0, 1, 2], [2, 0, 1]])
def test_stream_snapshot_ingest(spark, small_dir, scratch_dir, arrival):
    data = _landed(spark, small_dir, scratch_dir, "snapshot_files", 3, "modified_at", arrival=arrival)
    got = _twice(S.stream_snapshot_ingest_job, spark, data, scratch_dir)
    expected = landing.merge_snapshot_batches_job(spark, small_dir).toPandas()
    cols = ["id", "symbol", "timestamp", "price", "volume", "market_cap", "extracted_at"]
    assert_frames_match(got[cols], expected[cols], ["id"])


def test_incremental_returns(spark, small_dir, scratch_dir):
    got = S.incremental_returns_job(spark, small_dir, state_root=os.path.join(scratch_dir, "s")).toPandas()
    expected = transform.returns(spark, small_dir).toPandas()
    assert_frames_match(got, expected, ["id"])


def test_incremental_returns_resumes_after_a_stop(spark, small_dir, scratch_dir, monkeypatch):
    from marketlens.streaming import incremental

    state = os.path.join(scratch_dir, "state")
    original = incremental.IncrementalReturns.apply
    calls = []

    def stop_after_three(self, staged_batch, batch_id):
        if len(calls) == 3:
            raise RuntimeError("stopped")
        calls.append(batch_id)
        return original(self, staged_batch, batch_id)

    monkeypatch.setattr(incremental.IncrementalReturns, "apply", stop_after_three)
    with pytest.raises(RuntimeError, match="stopped"):
        S.incremental_returns_job(spark, small_dir, state_root=state)
    monkeypatch.setattr(incremental.IncrementalReturns, "apply", original)
    table = incremental.IncrementalReturns(spark, f"{state}/tables")
    assert table.finished_batches() == {1, 2, 3}
    got = S.incremental_returns_job(spark, small_dir, state_root=state).toPandas()
    expected = transform.returns(spark, small_dir).toPandas()
    assert_frames_match(got, expected, ["id"])


def test_split_by_id_rank_moves_no_rows(spark):
    from marketlens.streaming.incremental import split_by_id_rank

    raw = spark.createDataFrame([(7 * n, f"row {n}") for n in range(23)], "id long, symbol string")
    parts = split_by_id_rank(raw, 4)
    assert {r.id // 7: r.part for r in parts.collect()} == {n: n * 4 // 23 + 1 for n in range(23)}
    # only ids are ranked; whole rows are neither shuffled nor joined
    assert "Exchange" not in parts._jdf.queryExecution().executedPlan().toString()


def test_incremental_compaction(spark, small_dir, scratch_dir):
    from marketlens.operators.staging import stage_prices
    from marketlens.streaming.incremental import IncrementalReturns, split_by_id_rank

    raw = spark.read.parquet(f"{small_dir}/raw_prices.parquet")
    parts = split_by_id_rank(raw, 6)
    table = IncrementalReturns(spark, os.path.join(scratch_dir, "t"))
    for k in range(1, 7):
        table.apply(stage_prices(parts.where(F.col("part") == k).drop("part")), k)
        if k in (3, 5):
            table.compact()
    expected = transform.returns(spark, small_dir).toPandas()
    assert_frames_match(table.current().toPandas(), expected, ["id"])
