import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args: str) -> subprocess.CompletedProcess:
    return subprocess.run(
        [sys.executable, "-m", "ridestack", *args], cwd=REPO, capture_output=True, text=True, timeout=600
    )


def test_silver_then_gold_from_the_command_line(data_dir, scratch):
    bronze = f"{data_dir}/sf0.001/trip_records.parquet"
    silver = run("silver", "--bronze", bronze, "--silver", f"{scratch}/silver",
                 "--quarantine", f"{scratch}/quarantine", "--layout", "records")
    assert silver.returncode == 0, silver.stderr[-2000:]
    assert "silver written:" in silver.stdout
    gold = run("gold", "--silver", f"{scratch}/silver", "--gold", f"{scratch}/gold", "--layout", "records")
    assert gold.returncode == 0, gold.stderr[-2000:]
    assert sorted(os.listdir(f"{scratch}/gold")) == ["driver_performance", "hourly_demand", "surge_analysis"]


def test_quarantine_path_equal_to_silver_is_refused(data_dir, scratch):
    bronze = f"{data_dir}/sf0.001/trip_records.parquet"
    out = run("silver", "--bronze", bronze, "--silver", f"{scratch}/s", "--quarantine", f"{scratch}/s", "--layout", "records")
    assert out.returncode != 0 and "overlaps" in out.stderr


def test_stream_gold_from_the_command_line(spark, data_dir, scratch):
    import shutil

    from ridestack import reports
    from ridestack.streaming import gold_stream

    # A stream reads a folder of committed files, so the table is placed in one.
    bronze = f"{scratch}/bronze"
    os.makedirs(bronze)
    shutil.copy(f"{data_dir}/sf0.001/trip_records.parquet", f"{bronze}/part-0.parquet")
    out = run("stream-gold", "--bronze", bronze, "--target", f"{scratch}/hourly", "--checkpoint", f"{scratch}/ckpt",
              "--layout", "records")
    assert out.returncode == 0, out.stderr[-2000:]
    got = gold_stream.read_gold_table(spark, gold_stream.HOURLY_DEMAND, f"{scratch}/hourly")
    want = reports.hourly_demand_report(spark, f"{data_dir}/sf0.001")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
