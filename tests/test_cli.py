"""The command line lists the named queries and writes a query's result."""

from __future__ import annotations

from gridlens.__main__ import main, named_queries
from gridlens.sources.files import read_csv


def test_lists_every_catalog_query(capsys):
    assert main(["--list"]) == 0
    listed = {line.split(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert {"yearly_stats", "year_start", "month_start", "extremes", "landing_audit"} <= listed
    assert "year_start_query" not in listed
    assert listed == set(named_queries())


def test_writes_a_result(spark, small, folder):
    assert main(["top_carbon", small, f"{folder}/out", "--format", "csv"]) == 0
    back = read_csv(spark, f"{folder}/out")
    assert back.columns == ["rank", "year", "month", "avg_carbon_intensity", "avg_cfe"]
    assert back.count() == 5
