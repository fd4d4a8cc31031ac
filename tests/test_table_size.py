"""On-disk size of training tables."""

from pathlib import Path

from tapewise.sources.tables import save_table


def test_values_shared_across_symbols_compress_well_in_bucketed_table(spark, output):
    key_exprs = (
        "string(id DIV 4000) AS symbol",
        "date_add(DATE '2000-01-01', int(id % 4000)) AS trade_date",
    )
    df = spark.range(120_000).selectExpr(*key_exprs, "sin(id % 4000) AS bench_return")

    def save_and_get_size(table, name):
        save_table(table, f"{output}/{name}", buckets=1)
        return sum(
            file.stat().st_size for file in Path(output, name).rglob("*.parquet")
        )

    assert (
        save_and_get_size(df, "with")
        - save_and_get_size(df.drop("bench_return"), "without")
        < 2 * 8 * 4000
    )
