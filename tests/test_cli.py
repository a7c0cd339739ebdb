"""The command line lists every job and runs one over a source folder."""

from varejo.__main__ import main
from varejo.catalog import JOBS


def test_list_prints_every_job(capsys):
    main(["list"])
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_run_writes_a_result(spark, data_root, scratch_dir):
    out = f"{scratch_dir}/revenue"
    main(["revenue_total", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() == JOBS["revenue_total"](spark, f"{data_root}/sf0.001").count()
