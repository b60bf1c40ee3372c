from smogwatch.__main__ import main


def test_refresh_then_report_counts(spark, data_root, tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")
    assert main(["refresh", "--landing", str(data_root / "sf0.001"), "--warehouse", warehouse]) == 0
    assert main(["reports", "--warehouse", warehouse, "--as-of", "2025-01-01T00:00:00Z"]) == 0
    out = capsys.readouterr().out
    assert "city_pollution_rank" in out and "measurements" in out
