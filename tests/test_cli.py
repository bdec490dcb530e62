import json

import pandas as pd
import pytest

from millrace import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_describes_jobs_and_workloads(capsys):
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert "kv_profile: Validate the pairs" in stdout and "unique-keys=20000" in stdout


def test_job_accepts_options_and_writes_result(odd_dir, tmp_path):
    cli.main(
        ["job", "pages_above_rank", odd_dir, "variants=1a", "--output", str(tmp_path)]
    )
    assert set(pd.read_parquet(tmp_path / "pages_above_rank_result").variant) == {"1a"}
    cli.main(["job", "kv_encode_ids", odd_dir, "width=12", "--output", str(tmp_path)])
    assert "-00000000042" in set(
        pd.read_parquet(tmp_path / "kv_encode_ids_result").padded_id
    )


def test_workload_prints_one_record(capsys):
    cli.main(["workload", "count", "num-records=10", "num-trials=2"])
    record = json.loads(capsys.readouterr().out.removeprefix("results: "))
    assert (record["options"]["num-records"], len(record["results"])) == ("10", 2)


def test_unknown_option_exits_with_error_message(odd_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["job", "kv_encode_ids", odd_dir, "depth=3"])
    assert "unknown option 'depth'" in capsys.readouterr().err
