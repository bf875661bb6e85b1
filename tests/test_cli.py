"""The command line lists and runs jobs; partition sizing follows the input volume."""

from brandpulse.__main__ import main
from brandpulse.session import scale_settings


def test_run_writes_a_job_result(spark, data_root, tmp_path):
    out = tmp_path / "trending"
    assert main(["run", "trending_companies", f"{data_root}/sf0.001", "--output", str(out)]) == 0
    rows = spark.read.parquet(str(out)).collect()
    assert [r["rank"] for r in sorted(rows, key=lambda r: r["rank"])] == list(range(1, len(rows) + 1))


def test_scale_settings_grow_with_input():
    small = scale_settings(1 << 30)
    large = scale_settings(100 << 40)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20) + 1
    assert large["spark.sql.files.maxPartitionBytes"] == str(256 << 20)
