import pytest

from reviewlens import cli
from reviewlens.llm import jobs
from tests.support.tables import read_rows, read_parquet_rows


def test_cli_lists_and_runs_jobs(spark, small_dir, out, capsys, monkeypatch):
    with pytest.raises(SystemExit):
        cli.main(["--help"], cli.get_module_jobs(jobs))
    assert "near_duplicate_documents" in capsys.readouterr().out

    monkeypatch.setattr(cli, "session_builder", lambda: spark.builder)
    cli.main(
        ["pseudonymised_documents", "--data-dir", small_dir, "--result-dir", str(out)],
        cli.get_module_jobs(jobs),
    )
    assert len(read_parquet_rows(out)) == len(read_rows(small_dir, "documents"))
