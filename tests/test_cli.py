import os

from vetload.cli import main, parser


def test_parser_commands():
    args = parser().parse_args(["run", "--tables", "t", "--snapshots", "s", "--reports", "r", "--csv",
                                "--periods", "2023-01, 2023-02"])
    assert args.command == "run" and args.csv and args.periods == "2023-01, 2023-02"


def test_extract_then_report(spark, small_dir, scratch):
    snaps, reports = os.path.join(scratch, "snaps"), os.path.join(scratch, "reports")
    assert main(["extract", "--tables", small_dir, "--snapshots", snaps, "--as-of", "2027-01-01T00:00:00",
                 "--name", "dados_vendas_20270101_000000"]) == 0
    assert os.path.isdir(os.path.join(snaps, "dados_vendas_20270101_000000"))
    assert main(["report", "--snapshots", snaps, "--reports", reports, "--csv"]) == 0
    run = [d for d in os.listdir(reports) if d.startswith("relatorio_por_classificacao_")]
    assert len(run) == 1
    assert any(name.endswith(".csv") for name in os.listdir(os.path.join(reports, run[0])))


def test_report_with_fixed_periods(spark, small_dir, scratch):
    snaps, reports = os.path.join(scratch, "snaps"), os.path.join(scratch, "reports")
    assert main(["extract", "--tables", small_dir, "--snapshots", snaps, "--as-of", "2027-01-01T00:00:00"]) == 0
    assert main(["report", "--snapshots", snaps, "--reports", reports, "--periods", "2023-02,2023-01"]) == 0
    run = os.path.join(reports, os.listdir(reports)[0])
    matrices = [name for name in os.listdir(run) if not name.startswith("_")]
    assert matrices
    for name in matrices:
        assert spark.read.parquet(os.path.join(run, name)).columns == ["Centro", "2023-01", "2023-02"]


def test_run_between_dates(spark, small_dir, scratch):
    for way in (["--by-dates"], ["--query", "product_lines_query.sql"]):
        reports = os.path.join(scratch, way[-1])
        assert main(["run", "--tables", small_dir, "--snapshots", os.path.join(scratch, "snaps"), "--reports", reports,
                     "--start", "2024-03-01", "--end", "2024-03-31", *way]) == 0
        run = os.path.join(reports, os.listdir(reports)[0])
        assert spark.read.parquet(os.path.join(run, "_long")).filter("Periodo < '2024-02'").count() == 0
