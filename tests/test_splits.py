import random

import pytest
from pyspark.sql import functions as F

from quoteworks.operators import positions, splits
from quoteworks.sources.ratings_text import read_ratings, write_ratings_text
from quoteworks.sources.splits_io import write_splits

from helpers import SAMPLE_RATINGS, ratings_df, read_folder_lines


@pytest.mark.parametrize("block", [positions.DEFAULT_BLOCK, 2, 3])
def test_user_ordinals_golden(spark, block):
    got = splits.user_ordinal(ratings_df(spark), block=block).orderBy("pos").collect()
    assert [r["ordinal"] for r in got] == [1, 1, 2, 1, 2, 3, 3, 4, 1, 2]


@pytest.mark.parametrize(
    "start,stop,cap,test_pos",
    [(1, 1, 0, [1, 2, 4, 9]), (2, 3, 0, [3, 5, 6, 7, 10]), (2, 3, 3, [3, 5, 6]),
     (2, 3, -1, [3, 5, 6, 7, 10]), (3, 2, 5, [])],
)
@pytest.mark.parametrize("block", [positions.DEFAULT_BLOCK, 2])
def test_holdouts_golden(spark, start, stop, cap, test_pos, block):
    got = splits.holdout_split(ratings_df(spark), start, stop, cap, block=block)
    assert sorted(r["pos"] for r in got.where(F.col("split") == "test").collect()) == test_pos
    assert got.count() == 10


@pytest.mark.parametrize("k,folds", [(5, [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]), (4, [1, 1, 1, 2, 2, 3, 3, 3, 4, 4])])
def test_fold_blocks_golden(spark, k, folds):
    got = splits.assign_folds(ratings_df(spark), k, block=4).orderBy("pos").collect()
    assert [r["block"] for r in got] == folds


def test_split_file_order_golden(spark):
    got = [r["pos"] for r in splits.sort_ratings(ratings_df(spark)).collect()]
    assert got == [4, 3, 8, 1, 6, 10, 9, 7, 2, 5]


def _random_log(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    pos = 0
    for _ in range(n):
        pos += rnd.choice([1, 1, 2, 7])  # gaps in the log positions
        user = rnd.choice([1, 1, 1, 2, 3]) if rnd.random() < 0.5 else rnd.randint(4, 60)
        rows.append((pos, user, rnd.randint(1, 30), rnd.choice([None, 1, 2, 3, 4, 5]), rnd.randint(0, 10**6)))
    return rows


def test_ordinals_and_ranks_match_brute_force(spark):
    rows = _random_log()
    df = spark.createDataFrame(rows, "pos bigint, user_id bigint, item_id bigint, rating int, ts bigint")
    got = {r["pos"]: r["ordinal"] for r in positions.ordinal_within(df, block=16).collect()}
    seen = {}
    for pos, user, *_ in sorted(rows):
        seen[user] = seen.get(user, 0) + 1
        assert got[pos] == seen[user]
    ranks = {r["pos"]: r["rank"] for r in positions.rank_by_position(df, block=16).collect()}
    assert [ranks[p] for p, *_ in sorted(rows)] == list(range(1, len(rows) + 1))


def test_capped_holdout_laws(spark):
    rows = _random_log(600, 5)
    df = spark.createDataFrame(rows, "pos bigint, user_id bigint, item_id bigint, rating int, ts bigint")
    got = splits.holdout_split(df, 1, 4, 50, block=32).collect()
    cand = [r for r in got if 1 <= r["ordinal"] <= 4]
    test = [r["pos"] for r in got if r["split"] == "test"]
    assert len(test) == min(50, len(cand))
    base_cand = [r["pos"] for r in cand if r["split"] == "base"]
    assert not base_cand or max(test) < min(base_cand)


def test_kfold_laws_and_numbering(spark):
    rows = _random_log(333, 9)  # not divisible by the fold count
    df = spark.createDataFrame(rows, "pos bigint, user_id bigint, item_id bigint, rating int, ts bigint")
    folds = splits.number_split_files(splits.kfold_splits(df, 5, block=20), ["fold", "split"]).collect()
    assert len(folds) == 5 * len(rows)
    tests = [r["pos"] for r in folds if r["split"] == "test"]
    assert sorted(tests) == sorted(p for p, *_ in rows)
    sizes = sorted(sum(1 for r in folds if r["split"] == "test" and r["fold"] == f) for f in range(1, 6))
    assert sizes[-1] - sizes[0] <= 1
    for f in range(1, 6):
        for s in ("base", "test"):
            group = [r for r in folds if r["fold"] == f and r["split"] == s]
            order = sorted(group, key=lambda r: (r["user_id"], r["item_id"], r["pos"]))
            assert [r["seq"] for r in order] == list(range(1, len(group) + 1))


def test_split_files_are_sorted_text(spark, scratch):
    df = splits.holdout_split(ratings_df(spark), 1, 1, 0)
    write_splits(df, scratch + "/out", ("split",), mode="overwrite")
    test_lines = read_folder_lines(scratch + "/out/split=test")
    assert test_lines == ["1\t7\t2\t970", "2\t30\t4\t1000", "3\t6\t5\t920", "10\t5\t3\t990"]


def test_ratings_text_round_trip_over_many_files_and_blocks(spark, scratch):
    rows = _random_log(3000, 11)
    df = spark.createDataFrame(rows, "pos bigint, user_id bigint, item_id bigint, rating int, ts bigint")
    write_ratings_text(df, scratch + "/a", files=3)
    write_ratings_text(df.where(F.col("pos") < 500), scratch + "/b", files=2)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # many blocks per file
    try:
        back = read_ratings(spark, [scratch + "/a", scratch + "/b"]).orderBy("pos").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = [r[1:] for r in sorted(rows)] + [r[1:] for r in sorted(rows) if r[0] < 500]
    assert [r["pos"] for r in back] == list(range(1, len(expected) + 1))
    assert [tuple(r)[1:] for r in back] == expected


def test_number_rows_groups_spanning_tasks(spark):
    df = spark.range(0, 1000).select(
        (F.col("id") % 3).alias("g"), (F.col("id") * 7 % 1000).alias("v")
    ).repartition(7)
    got = positions.number_rows(df, ["v"], ["g"], "seq").collect()
    for g in range(3):
        part = sorted((r["v"], r["seq"]) for r in got if r["g"] == g)
        assert [s for _, s in part] == list(range(1, len(part) + 1))


def test_sample_rows_fixture_shape():
    assert len(SAMPLE_RATINGS) == 10


def test_top_k_per_group_spread_matches_brute_force(spark):
    rnd = random.Random(12)
    rows = [("hot" if rnd.random() < 0.7 else f"g{rnd.randint(1, 5)}", i, rnd.randint(0, 20))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, item bigint, c bigint")
    got = positions.top_k_per_group(df, ["g"], [F.desc("c"), F.asc("item")], 3,
                                    spread_by="item", spread=8).collect()
    want = {}
    for g, item, c in sorted(rows, key=lambda r: (r[0], -r[2], r[1])):
        want.setdefault(g, [])
        if len(want[g]) < 3:
            want[g].append(item)
    assert {g: [r["item"] for r in sorted((r for r in got if r["g"] == g), key=lambda r: r["rank"])]
            for g in want} == want


def test_presorted_split_write_keeps_file_order(spark, scratch):
    rows = _random_log(700, 21)
    df = spark.createDataFrame(rows, "pos bigint, user_id bigint, item_id bigint, rating int, ts bigint")
    numbered = splits.number_split_files(splits.kfold_splits(df, 3, block=50), ["fold", "split"])
    write_splits(numbered, scratch + "/k", ("fold", "split"), presorted=True)
    for f in range(1, 4):
        for s in ("base", "test"):
            lines = read_folder_lines(f"{scratch}/k/fold={f}/split={s}")
            want = sorted((r for r in numbered.collect() if r["fold"] == f and r["split"] == s),
                          key=lambda r: r["seq"])
            assert lines == [f"{r['user_id']}\t{r['item_id']}\t{'' if r['rating'] is None else r['rating']}\t{r['ts']}"
                             for r in want]


def test_fold_sizes_count_every_set(spark):
    for rows in (SAMPLE_RATINGS, SAMPLE_RATINGS[:3], []):  # three rows leave two of five test sets empty
        df = ratings_df(spark, rows)
        expected = {}
        for r in splits.kfold_splits(df, 5).collect():
            expected.setdefault((r.fold, r.split), []).append((r.user_id, r.item_id))
        got = {(r.fold, r.split): (r.rows, r.users, r.items) for r in splits.fold_sizes(df, 5).collect()}
        assert got == {k: (len(v), len({u for u, _ in v}), len({i for _, i in v})) for k, v in expected.items()}
