"""Test interpolation of missing years across many time series."""

from gridloom.operators import relational
from gridloom.translation.series import interpolate_years
from tests.support import create_df, rows


def test_partition_size_stays_bounded_with_many_series(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_PARTITION", 100, raising=False)
    records = [
        {"technology": f"T{i}", "model_year": year, "val": val}
        for i in range(1000)
        for year, val in ((2030, 1.0), (2032, 3.0))
    ]
    interpolated_df = interpolate_years(create_df(spark, "national_params", records))
    by_partition = interpolated_df.selectExpr(
        "val", "spark_partition_id() AS task"
    ).groupBy("task", "val")
    partition_sizes = rows(by_partition.count(), "val", "count")
    assert all(val == 2.0 and size <= 100 for val, size in partition_sizes)
    assert sum(size for _, size in partition_sizes) == 1000
