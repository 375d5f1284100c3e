import os

import pytest
from pyspark.sql import functions as F

from quoteworks import cli
from quoteworks.sources import warehouse

from helpers import SAMPLE_QUOTES, quotes_df, read_folder_lines, tsv


def test_create_insert_select_drop_repeatable(spark):
    quotes_df(spark).createOrReplaceTempView("sample_quotes")
    for _ in range(2):
        warehouse.execute_script(spark, [
            "DROP TABLE IF EXISTS wh_test_totals",
            "CREATE TABLE wh_test_totals (symbol STRING, total_volume BIGINT)",
            "INSERT INTO wh_test_totals SELECT symbol, sum(volume) FROM sample_quotes GROUP BY symbol",
        ])
        rows = list(warehouse.as_records(warehouse.select_query(
            spark, "SELECT * FROM wh_test_totals ORDER BY symbol")))
        assert rows[0] == {"symbol": "AAA", "total_volume": 1000} and len(rows) == 4
    warehouse.execute_statement(spark, "DROP TABLE wh_test_totals")
    with pytest.raises(Exception):
        warehouse.select_query(spark, "SELEC broken")


def test_bucketed_table_groups_without_shuffle(spark):
    table = warehouse.write_bucketed(quotes_df(spark), "wh_test_bucketed", "symbol", 4)
    assert sorted(map(tuple, table.collect())) == sorted(SAMPLE_QUOTES)
    plan = table.groupBy("symbol").agg(F.sum("volume"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    # each file holds rows of its own bucket only: the hash of every symbol in
    # a file gives the bucket id in the file name
    per_file = (
        table.select(F.col("_metadata.file_name").alias("f"),
                     F.pmod(F.hash("symbol"), F.lit(4)).alias("b"))
        .groupBy("f").agg(F.collect_set("b").alias("bs")).collect()
    )
    assert per_file and all(len(r["bs"]) == 1 for r in per_file)
    assert all(int(r["f"].split("_")[-1].split(".")[0]) == r["bs"][0] for r in per_file)
    small = warehouse.write_bucketed(quotes_df(spark), "wh_test_bucketed1", "symbol", 4,
                                     one_file_per_bucket=True)
    files = small.select(F.col("_metadata.file_name")).distinct().count()
    assert files <= 4


def test_save_table_replaces(spark):
    df = quotes_df(spark)
    warehouse.save_table(df, "wh_test_copy")
    assert warehouse.save_table(df, "wh_test_copy").count() == len(SAMPLE_QUOTES)


def _lines():
    return ["\t".join(str(v) for v in r) + "\n" for r in SAMPLE_QUOTES]


def test_cli_reports_and_exit_codes(spark, scratch):
    src = tsv(os.path.join(scratch, "in"), _lines())
    out = os.path.join(scratch, "totals")
    assert cli.run(["total-volume", src, out]) == 0
    assert read_folder_lines(out) == ["AAA\t1000", "BBB\t1000", "CCC\t4000000000", "aaa\t90"]
    assert cli.run(["total-volume", src, out]) == 1  # existing output refused
    assert cli.run(["total-volume", src, out, "--overwrite"]) == 0
    ranked = os.path.join(scratch, "ranked")
    assert cli.run(["volume-ranking", out, ranked]) == 0
    assert read_folder_lines(ranked) == ["aaa\t90", "AAA\t1000", "BBB\t1000", "CCC\t4000000000"]
    rng = os.path.join(scratch, "range")
    assert cli.run(["price-range", src, rng, "HIGH"]) == 0
    assert read_folder_lines(rng)[0] == "AAA\tmin: 10.75   max: 11.75"
    assert cli.run(["price-range", src, os.path.join(scratch, "x"), "volume"]) == 1
    assert not os.path.exists(os.path.join(scratch, "x"))
    ad = os.path.join(scratch, "ad")
    assert cli.run(["advance-decline", src, ad]) == 0
    assert read_folder_lines(ad) == ["2020-01-02\tinc: 2   dec: 1", "2020-01-03\tinc: 2   dec: 1",
                                     "2020-01-06\tinc: 0   dec: 1"]
    assert cli.run(["open-range", os.path.join(scratch, "missing"), os.path.join(scratch, "o")]) == 1


def test_cli_splits(spark, scratch):
    from helpers import SAMPLE_RATINGS

    src = tsv(os.path.join(scratch, "r"), ["\t".join(map(str, r)) + "\n" for r in SAMPLE_RATINGS])
    out = os.path.join(scratch, "folds")
    assert cli.run(["kfold-split", out, src]) == 0
    assert read_folder_lines(os.path.join(out, "fold=1", "split=test")) == ["2\t30\t4\t1000", "10\t5\t3\t990"]
    hold = os.path.join(scratch, "hold")
    assert cli.run(["holdout-split", "ua", "2", "3", "3", src, "--out", hold]) == 0
    assert len(read_folder_lines(os.path.join(hold, "name=ua", "split=test"))) == 3


def test_partitioned_export_rewrite_replaces(spark, scratch):
    from quoteworks.plans.warehouse_jobs import export_partitioned, read_export

    rows = [("X", "A", "2020-01-02", 1.0, 1.0, 1.0, 1.0, 1, 1.0),
            ("X", "A", None, 1.0, 1.0, 1.0, 1.0, 1, 1.0),
            ("Y", "B", "2019/05/01", 1.0, 1.0, 1.0, 1.0, 1, 1.0)]
    df = quotes_df(spark, rows)
    path = os.path.join(scratch, "export")
    export_partitioned(df, path)
    export_partitioned(df, path)
    back = sorted((r["exchange"], r["date"] or "", r["year"] or 0) for r in read_export(spark, path).collect())
    assert back == [("X", "", 0), ("X", "2020-01-02", 2020), ("Y", "2019/05/01", 2019)]
    assert sorted(os.listdir(os.path.join(path, "exchange=X"))) == ["year=2020", "year=__HIVE_DEFAULT_PARTITION__"]
