import math
import random

from pyspark.sql import functions as F

from quoteworks.operators import models


def _log(n=800, seed=2):
    rnd = random.Random(seed)
    rows = []
    for pos in range(1, n + 1):
        user = rnd.choice([1, 1, 2]) if rnd.random() < 0.3 else rnd.randint(3, 40)
        item = rnd.randint(1, 8) if rnd.random() < 0.5 else rnd.randint(9, 60)
        rows.append((pos, user, item, None if rnd.random() < 0.05 else rnd.randint(1, 5), rnd.randint(0, 10**5)))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "pos bigint, user_id bigint, item_id bigint, rating int, ts bigint")


def test_top_unrated_items_exact(spark):
    rows = _log()
    df = frame(spark, rows).where(F.col("rating").isNotNull())
    scores = models.popularity_scores(df)
    got = {}
    for r in models.top_unrated_items(df, scores, 10).collect():
        got.setdefault(r["user_id"], []).append((r["rank"], r["item_id"], r["score"]))
    counts = {}
    owned = {}
    for _, u, i, rating, _ in rows:
        if rating is not None:
            counts[i] = counts.get(i, 0) + 1
            owned.setdefault(u, set()).add(i)
    ordered = sorted(counts, key=lambda i: (-counts[i], i))
    for u, items in owned.items():
        expect = [i for i in ordered if i not in items][:10]
        assert [i for _, i, _ in sorted(got[u])] == expect
        assert [k for k, _, _ in sorted(got[u])] == list(range(1, len(expect) + 1))
    assert set(got) == set(owned)


def test_item_mean_fold_errors_brute_force(spark):
    rows = _log(503, 7)
    got = {r["fold"]: r for r in models.item_mean_fold_errors(frame(spark, rows), 5).collect()}
    n = len(rows)
    block = {pos: (r - 1) * 5 // n + 1 for r, (pos, *_rest) in enumerate(sorted(rows), 1)}
    for f in range(1, 6):
        train = [x for x in rows if block[x[0]] != f and x[3] is not None]
        test = [x for x in rows if block[x[0]] == f and x[3] is not None]
        means = {}
        for x in train:
            means.setdefault(x[2], []).append(x[3])
        g = sum(x[3] for x in train) / len(train)
        sq = [((sum(means[x[2]]) / len(means[x[2]])) if x[2] in means else g) - x[3] for x in test]
        assert got[f]["n_train"] == len(train) and got[f]["n_test"] == len(test)
        assert got[f]["covered"] == sum(1 for x in test if x[2] in means)
        assert math.isclose(got[f]["rmse"], math.sqrt(sum(e * e for e in sq) / len(sq)), rel_tol=1e-9)


def test_item_similarity_brute_force(spark):
    rows = _log(600, 4)
    got = {(r["item_a"], r["item_b"]): (r["common"], r["cosine"])
           for r in models.popular_item_similarity(frame(spark, rows), 12).collect()}
    cur = {}
    for pos, u, i, rating, ts in rows:
        key = (ts is not None, ts, pos)
        if (u, i) not in cur or key > cur[(u, i)][0]:
            cur[(u, i)] = (key, rating)
    vec = {}
    for (u, i), (_, rating) in cur.items():
        if rating is not None:
            vec.setdefault(i, {})[u] = rating
    pop = sorted(vec, key=lambda i: (-len(vec[i]), i))[:12]
    expect = {}
    for a in pop:
        for b in pop:
            if a < b:
                common = set(vec[a]) & set(vec[b])
                if common:
                    dot = sum(vec[a][u] * vec[b][u] for u in common)
                    na = math.sqrt(sum(v * v for v in vec[a].values()))
                    nb = math.sqrt(sum(v * v for v in vec[b].values()))
                    expect[(a, b)] = (len(common), dot / (na * nb))
    assert set(got) == set(expect)
    for k, (c, cos) in expect.items():
        assert got[k][0] == c and math.isclose(got[k][1], cos, rel_tol=1e-9)


def test_biases_one_round_by_hand(spark):
    rows = [(1, 1, 1, 5, 0), (2, 1, 2, 3, 0), (3, 2, 1, 4, 0)]
    users, items, means = models.baseline_biases(frame(spark, rows), rounds=1)
    assert means.first()["mu"] == 4.0
    bi = {r["item_id"]: r["bias"] for r in items.collect()}
    assert math.isclose(bi[1], (1 + 0) / 27) and math.isclose(bi[2], -1 / 26)
    bu = {r["user_id"]: r["bias"] for r in users.collect()}
    assert math.isclose(bu[1], ((5 - 4 - bi[1]) + (3 - 4 - bi[2])) / 12)


def test_ten_bias_rounds_in_plain_python(spark):
    df = frame(spark, _log(300, 8)).where(F.col("rating").isNotNull())
    rows = [(r.user_id, r.item_id, r.rating) for r in df.collect()]
    mu = sum(r for _, _, r in rows) / len(rows)
    bu, bi = dict.fromkeys((u for u, _, _ in rows), 0.0), {}
    for _ in range(10):
        for i in {i for _, i, _ in rows}:
            left = [r - mu - bu[u] for u, j, r in rows if j == i]
            bi[i] = sum(left) / (25 + len(left))
        for u in bu:
            left = [r - mu - bi[i] for v, i, r in rows if v == u]
            bu[u] = sum(left) / (10 + len(left))
    users, items, _ = models.baseline_biases(df, 10)
    for want, got in ((bu, {r.user_id: r.bias for r in users.collect()}), (bi, {r.item_id: r.bias for r in items.collect()})):
        assert set(want) == set(got)
        assert all(math.isclose(want[k], got[k], abs_tol=1e-12) for k in want)


def test_grouped_biases_equal_separate_fits(spark):
    rows = _log(300, 8)
    df = frame(spark, rows).where(F.col("rating").isNotNull())
    both = df.withColumn("g", F.lit(1)).unionByName(df.where(F.col("pos") > 100).withColumn("g", F.lit(2)))
    users, items, _ = models.baseline_biases(both, 3, by=("g",))
    for g, part in [(1, df), (2, df.where(F.col("pos") > 100))]:
        su, si, _ = models.baseline_biases(part, 3)
        want = {r["item_id"]: r["bias"] for r in si.collect()}
        got = {r["item_id"]: r["bias"] for r in items.where(F.col("g") == g).collect()}
        assert set(want) == set(got)
        assert all(math.isclose(want[i], got[i], abs_tol=1e-12) for i in want)


def test_factorization_close_to_baseline_and_top_n_hits(spark, data_root):
    from quoteworks import tables
    from quoteworks.plans import model_jobs

    d = f"{data_root}/sf0.001"
    for r in model_jobs.matrix_factorization_rmse(spark, d).collect():
        assert math.isfinite(r["rmse_model"]) and r["rmse_model"] <= 1.02 * r["rmse_baseline"]
    recs = model_jobs.top_n_recommendations(spark, d)
    labelled = model_jobs.splits.holdout_split(
        tables.ratings(spark, d).select("pos", "user_id", "item_id", "rating"), 1, 10, 100000)
    test_pairs = labelled.where(F.col("split") == "test").select("user_id", "item_id").distinct()
    hits = recs.join(test_pairs, ["user_id", "item_id"]).count()
    assert hits > 0


def test_fold_biases_in_many_cells_equal_separate_fits(spark, monkeypatch):
    monkeypatch.setattr(models, "CELL_ROWS", 40)
    df = frame(spark, _log(300, 8)).where(F.col("rating").isNotNull()).withColumn("block", (F.col("pos") % 3 + 1).cast("int"))
    together = models.baseline_biases(df, 2, folds=3)
    monkeypatch.undo()
    mean = together[2].first()["mu"]
    for fold in (1, 3):
        *separate, mu = models.baseline_biases(df.where(F.col("block") != fold), 2)
        assert math.isclose(mean[fold - 1], mu.first()["mu"])
        for key, many, one in zip(("user_id", "item_id"), together, separate, strict=False):
            want = {r[key]: (r["n"], r["bias"]) for r in one.collect()}
            got = {r[key]: (r["n"][fold - 1], r["bias"][fold - 1]) for r in many.collect() if r["n"][fold - 1]}
            assert set(want) == set(got)
            assert all(got[i][0] == n and math.isclose(got[i][1], bias, abs_tol=1e-12) for i, (n, bias) in want.items())
