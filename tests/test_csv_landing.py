"""CSV snapshots: written by the extract sink, read back from a landing folder."""

from __future__ import annotations

import datetime as dt
import os
from marketlens.plans.landing import load_landing_folder
from marketlens.plans.layers import LayerStore
from marketlens.sources.landing import landing_lines


def test_header_binds_by_name_and_newest_wins(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    # made-up snapshot files: the older name is touched last, and its columns are reordered
    with open(os.path.join(landing, "snap_20240102_000000.csv"), "w") as f:
        f.write("symbol,timestamp,price,volume,market_cap,extracted_at\n")
        f.write("AAA,2024-01-01 00:00:00,1.5,10,20,2024-01-02 00:00:00\n")
    with open(os.path.join(landing, "snap_20240101_000000.csv"), "w") as f:
        f.write("timestamp,symbol,volume,price,extracted_at\n")
        f.write("2024-01-01 00:00:00,BBB,NA,2.5,2024-01-01T05:00:00.25\n")
        f.write("2024-01-01 00:00:00,BBB,3,9.5,2024-01-01 06:00:00\n")
        f.write("2024-01-02 00:00:00,BBB,4,3.5,2024-01-02 06:00:00\n")
    os.utime(os.path.join(landing, "snap_20240102_000000.csv"), (1_700_000_000, 1_700_000_000))
    os.utime(os.path.join(landing, "snap_20240101_000000.csv"), (1_700_000_500, 1_700_000_500))
    raw = load_landing_folder(spark, landing, LayerStore(spark, os.path.join(scratch_dir, "s")))
    got = raw.orderBy("id").collect()
    assert [(r.id, r.symbol, r.price, r.volume) for r in got] == [(1, "BBB", 2.5, None), (2, "BBB", 3.5, 4.0)]
    assert got[0].market_cap is None and got[1].market_cap == 3.5 * 4 * 0.001
    assert got[0].extracted_at == dt.datetime(2024, 1, 1, 5, 0, 0, 250000)


def test_lines_are_numbered_without_gathering_a_file(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "snap_1.csv")
    os.mkdir(folder)
    header = "symbol,timestamp,price,volume,market_cap,extracted_at"
    for part, rows in enumerate([["A", "", "B"], [], ["C", "D"]]):
        with open(os.path.join(folder, f"part-{part}.csv"), "w") as out:
            out.write("\n".join([header, *(row and f"{row},,1,,," for row in rows)]) + "\n")
    _, lines = landing_lines(spark, scratch_dir)
    assert sorted((r.line_no, r.symbol) for r in lines.collect()) == [(1, "A"), (2, "B"), (3, "C"), (4, "D")]
    # a window over the lines would bring a whole split into one task
    assert "row_number" not in lines._jdf.queryExecution().optimizedPlan().toString()
