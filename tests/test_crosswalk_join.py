"""Tests that the crosswalk is not broadcast in joins, since its size grows with the model."""

from gridloom.translation.queries import translate_capital_cost
from tests.support import write_tables


def test_crosswalk_is_not_broadcast_despite_small_file_size(
    spark, tmp_path, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "256k"})
    sources = [f"PLANT_{i}" for i in range(100)]
    crosswalk_rows = [(f"{i:03d}XX", "PowerPlants", "HYD", sources) for i in range(200)]
    translate_capital_cost(
        spark, write_tables(tmp_path, {"crosswalk": crosswalk_rows})
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out
