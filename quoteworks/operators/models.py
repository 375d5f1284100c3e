"""Rating models: damped baseline biases, fold errors, factorisation,
recommendations and item-item similarity."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, stored
from .positions import number_rows, ordinal_within
from .ratings import latest_rating_per_pair, rated
from .splits import assign_folds


CELL_ROWS = 2_000_000  # observations that one task adds up at a time


def _cell_sums(own: str, other: str, by: list[str], models: int):
    """Task that adds up, per ``own`` id of a cell, its observations and what
    the biases of the ``other`` ids leave of their ratings, for every model."""

    def run(rows: pd.DataFrame, biases: pd.DataFrame) -> pd.DataFrame:
        ids, at = np.unique(rows[own].to_numpy(), return_inverse=True)
        place = pd.Index(biases[other]).get_indexer(rows[other])
        block, rating = rows["block"].to_numpy(), rows["rating"].to_numpy()
        sums = {c: rows[c].iloc[: len(ids)].to_numpy() for c in by} | {own: ids}
        for m in range(1, models + 1):
            used = block != m
            bias = np.append(biases[f"b{m}"].to_numpy(), 0.0)[place]  # 0 for ids without one yet
            sums[f"n{m}"] = np.bincount(at[used], minlength=len(ids))
            sums[f"r{m}"] = np.bincount(at[used], (rating - bias)[used], len(ids))
        return pd.DataFrame(sums)

    return run


def baseline_biases(obs: DataFrame, rounds: int = 10, item_damping: float = 25.0,
                    user_damping: float = 10.0, by: tuple[str, ...] = (),
                    folds: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit user and item biases around the mean by alternating damped
    updates: items from the current user biases, then users from the new
    item biases.  Returns (user biases, item biases, means), each keyed by
    the ``by`` columns as well, so several independent models are fitted in
    the same passes.

    With ``folds``, one model is fitted for each fold to the observations whose
    ``block`` (from 1) is another; ``n``, ``bias`` and ``mu`` are then arrays
    with one entry per fold.  No observation is copied for that.

    Users and items are dealt into groups, and the observations of a user group
    and an item group form a cell.  They are dealt once; a round only sends
    each bias to the cells of its group, and one sum per id and cell back.
    """
    g, models = list(by), folds or 1
    numbers = range(1, models + 1)
    obs = obs.select(*g, "user_id", "item_id", (F.col("block") if folds else F.lit(0)).cast("int").alias("block"),
                     F.col("rating").cast("double").alias("rating"))
    means = cut_lineage(obs.groupBy(*g).agg(*[F.avg(F.when(F.col("block") != m, F.col("rating"))).alias(f"mu{m}") for m in numbers]))
    side = math.ceil(math.sqrt(max(1, obs.count()) / CELL_ROWS))
    cell = [*g, "user_id_group", "item_id_group"]

    def group(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(side)).cast("int").alias(f"{key}_group")

    cells = obs.select("*", group("user_id"), group("item_id")).repartition(4 * side * side, *cell).sortWithinPartitions(*cell).persist()

    def updated(own: str, other: str, biases: DataFrame, damping: float) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(side - 1))).alias(f"{own}_group")
        sent = biases.select(*g, other, *[f"b{m}" for m in numbers], group(other), every)
        kinds = [f"{c} {obs.schema[c].dataType.simpleString()}" for c in [*g, own]] + [f"n{m} long, r{m} double" for m in numbers]
        sums = cells.groupBy(*cell).cogroup(sent.groupBy(*cell)).applyInPandas(_cell_sums(own, other, g, models), ", ".join(kinds))
        sums = sums.groupBy(*g, own).agg(*[F.sum(f"{x}{m}").alias(f"{x}{m}") for m in numbers for x in "nr"])
        sums = sums.join(F.broadcast(means), g) if g else sums.crossJoin(F.broadcast(means))  # one row per group
        return cut_lineage(sums.select(*g, own, *[f"n{m}" for m in numbers], *[
            ((F.col(f"r{m}") - F.col(f"n{m}") * F.col(f"mu{m}")) / (damping + F.col(f"n{m}"))).alias(f"b{m}") for m in numbers]))

    users = obs.select(*g, "user_id", *[F.lit(0.0).alias(f"b{m}") for m in numbers]).limit(0)
    for _ in range(rounds):
        items = updated("item_id", "user_id", users, item_damping)
        users = updated("user_id", "item_id", items, user_damping)
    cells.unpersist()

    def named(frame: DataFrame, *names: tuple[str, str]) -> DataFrame:
        kept = [c for c in (*g, "user_id", "item_id") if c in frame.columns]
        return frame.select(*kept, *[(F.array(*[f"{x}{m}" for m in numbers]) if folds else F.col(f"{x}1")).alias(name) for x, name in names])

    return named(users, ("n", "n"), ("b", "bias")), named(items, ("n", "n"), ("b", "bias")), named(means, ("mu", "mu"))


def bias_table(obs: DataFrame, rounds: int = 10) -> DataFrame:
    users, items, means = baseline_biases(obs, rounds)
    return (
        users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "n", "bias")
        .unionByName(items.select(F.lit("item").alias("kind"), F.col("item_id").alias("id"), "n", "bias"))
        .withColumn("global_mean", means.select("mu").scalar())
    )


def item_mean_fold_errors(ratings: DataFrame, k: int = 5) -> DataFrame:
    """RMSE per fold of predicting a test rating by the movie's mean training
    rating (or the fold's overall training mean for unseen movies).

    Nothing is replicated k times: with per-(movie, block) counts, sums and
    sums of squares, a fold's training statistics are the movie totals minus
    its own block, and the squared error of a constant prediction p over a
    block is ss - 2ps + np^2.
    """
    blocks = rated(assign_folds(ratings.select("pos", "item_id", "rating"), k))
    r = F.col("rating").cast("double")
    ib = blocks.groupBy("item_id", "block").agg(
        F.count(F.lit(1)).alias("n"), F.sum(r).alias("s"), F.sum(r * r).alias("ss")
    )
    totals = Window.partitionBy("item_id")
    ib = ib.withColumn("tn", F.sum("n").over(totals) - F.col("n")).withColumn(
        "ts", F.sum("s").over(totals) - F.col("s")
    )
    gb = blocks.groupBy("block").agg(F.count(F.lit(1)).alias("gn"), F.sum(r).alias("gs"))
    all_blocks = Window.partitionBy()
    gb = gb.select(
        "block",
        "gn",
        (F.sum("gn").over(all_blocks) - F.col("gn")).alias("n_train"),
        ((F.sum("gs").over(all_blocks) - F.col("gs"))
         / (F.sum("gn").over(all_blocks) - F.col("gn"))).alias("gmean"),
    )
    x = ib.join(gb, "block")
    pred = F.when(F.col("tn") > 0, F.col("ts") / F.col("tn")).otherwise(F.col("gmean"))
    sse = F.col("ss") - 2 * pred * F.col("s") + F.col("n") * pred * pred
    per = x.groupBy("block").agg(
        F.first("n_train").alias("n_train"),
        F.sum("n").alias("n_test"),
        F.sum(F.when(F.col("tn") > 0, F.col("n")).otherwise(0)).alias("covered"),
        F.sum(sse).alias("_sse"),
    )
    return per.select(
        F.col("block").cast("int").alias("fold"),
        F.col("n_train").cast("bigint").alias("n_train"),
        F.col("n_test").cast("bigint").alias("n_test"),
        F.col("covered").cast("bigint").alias("covered"),
        F.sqrt(F.greatest(F.col("_sse"), F.lit(0.0)) / F.col("n_test")).alias("rmse"),
    )


def factorization_fold_errors(ratings: DataFrame, k: int = 5, rank: int = 8,
                              reg: float = 0.3, iterations: int = 5,
                              bias_rounds: int = 5, item_damping: float = 2.0,
                              user_damping: float = 50.0, seed: int = 7) -> DataFrame:
    """Per fold: train a biased low-rank model on the training rows only
    (damped user and item biases, then ALS on the residuals) and score test
    rows whose user and movie both occur in training, next to the movie-mean
    baseline on the same rows.

    The biases of all folds are fitted together, without copying a rating for
    each; only the factor models are fitted fold by fold.  Movie
    effects dominate rating data like this, so the biases damp movies
    lightly and users heavily; the residual factors are regularised so they
    only add what generalises.
    """
    from pyspark.ml.recommendation import ALS

    blocks = rated(assign_folds(ratings.select("pos", "user_id", "item_id", "rating"), k)).select("block", "user_id", "item_id", "rating")
    blocks = stored(blocks)
    users, items, means = baseline_biases(blocks, bias_rounds, item_damping, user_damping, folds=k)
    # The factor model takes 32-bit ids, so users and movies are numbered.
    known = F.zip_with("bias", "n", lambda bias, n: F.when(n > 0, bias))  # null where a fold's training rows lack the id
    users = number_rows(users, ["user_id"], name="user_no").select("user_id", F.col("user_no").cast("int"), known.alias("bu"))
    items = number_rows(items, ["item_id"], name="item_no").select("item_id", F.col("item_no").cast("int"), known.alias("bi"))
    by_block = blocks.groupBy("item_id", "block").agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    folds = range(1, k + 1)
    others = [F.when(F.col("block") != f, F.struct("n", "s")) for f in folds]
    item_means = by_block.groupBy("item_id").agg(F.array(*[F.try_divide(F.sum(o["s"]), F.sum(o["n"])) for o in others]).alias("imean"))

    def own(column: str) -> Column:
        """The entry of the fold that a rating tests."""
        return F.get(column, F.col("block") - 1)

    joined = blocks.join(users, "user_id").join(items.join(item_means, "item_id"), "item_id").crossJoin(F.broadcast(means))
    rows = stored(joined.select(
        F.col("block").alias("fold"), "user_no", "item_no", "rating", own("imean").alias("imean"),
        (own("mu") + own("bu") + own("bi")).alias("base"),
        # the factor model reads its ratings as floats
        *[(F.col("rating") - F.col("mu")[f - 1] - F.col("bu")[f - 1] - F.col("bi")[f - 1]).cast("float").alias(f"resid{f}") for f in folds]))
    scored = None
    for fold in folds:
        model = ALS(
            rank=rank, maxIter=iterations, regParam=reg, userCol="user_no", itemCol="item_no",
            ratingCol=f"resid{fold}", coldStartStrategy="drop", seed=seed,
        ).fit(rows.where(F.col("fold") != fold).select("user_no", "item_no", f"resid{fold}"))
        test = rows.where((F.col("fold") == fold) & F.col("base").isNotNull()).select("fold", "user_no", "item_no", "rating", "imean", "base")
        part = model.transform(test)
        scored = part if scored is None else scored.unionByName(part)
    est = F.col("prediction") + F.col("base")
    return scored.groupBy(F.col("fold").cast("int").alias("fold")).agg(
        F.count(F.lit(1)).alias("scored"),
        F.sqrt(F.avg(F.pow(est - F.col("rating"), 2))).alias("rmse_model"),
        F.sqrt(F.avg(F.pow(F.col("imean") - F.col("rating"), 2))).alias("rmse_baseline"),
    )


def top_unrated_items(user_items: DataFrame, item_scores: DataFrame, n: int = 10) -> DataFrame:
    """For every user in ``user_items`` (user_id, item_id), the ``n`` best
    items by ``item_scores`` (item_id, score; higher first, ties to the
    smaller id) that the user does not already have.

    Exact without pairing users with all items: items get a global rank k;
    a user's owned ranks r_1 < r_2 < ... leave gaps, and the answer is the
    first ``n`` ranks inside those gaps.  Only gaps preceded by fewer than
    ``n`` free ranks matter, so each user emits at most ``n`` rows.
    """
    ranked = number_rows(item_scores, [F.desc("score"), F.asc("item_id")], name="k")
    n_items = ranked.agg(F.count(F.lit(1))).scalar()
    owned = user_items.select("user_id", "item_id").distinct().join(
        ranked.select("item_id", "k"), "item_id"
    )
    owned = ordinal_within(owned, "user_id", "k", "j")
    nxt = owned.select("user_id", (F.col("j") - 1).alias("j"), F.col("k").alias("k_next"))
    gaps = owned.join(nxt, ["user_id", "j"], "left").select(
        "user_id",
        (F.col("k") + 1).alias("g_start"),
        F.coalesce(F.col("k_next") - 1, n_items).alias("g_end"),
        (F.col("k") - F.col("j")).alias("before"),
    )
    first = owned.where(F.col("j") == 1).select(
        "user_id", F.lit(1).cast("bigint").alias("g_start"),
        (F.col("k") - 1).alias("g_end"), F.lit(0).cast("bigint").alias("before"),
    )
    gaps = gaps.unionByName(first).where(
        (F.col("g_start") <= F.col("g_end")) & (F.col("before") < n)
    )
    last = F.least(F.col("g_end"), F.col("g_start") + (n - F.col("before")) - 1)
    picks = gaps.select(
        "user_id", "g_start", "before", F.explode(F.sequence("g_start", last)).alias("k")
    )
    return picks.join(ranked.select("k", "item_id", "score"), "k").select(
        "user_id",
        (F.col("before") + F.col("k") - F.col("g_start") + 1).cast("int").alias("rank"),
        "item_id",
        F.col("score").cast("double").alias("score"),
    )


def popularity_scores(train: DataFrame) -> DataFrame:
    """Item score = number of training rows: the model behind the list."""
    return train.groupBy("item_id").agg(F.count(F.lit(1)).cast("double").alias("score"))


def _partial_gram(m: int):
    """Per task: sums of r_a * r_b and co-rating counts over the task's
    users, for every index pair a <= b, as one row per non-zero cell."""

    def fn(batches):
        import numpy as np
        import pandas as pd

        dot = np.zeros((m, m))
        both = np.zeros((m, m))
        for pdf in batches:
            for entries in pdf["v"]:
                idx = np.fromiter((e["idx"] for e in entries), dtype=np.int64)
                r = np.fromiter((e["r"] for e in entries), dtype=np.float64)
                cell = np.ix_(idx, idx)
                dot[cell] += np.outer(r, r)
                both[cell] += 1.0
        a, b = np.nonzero(np.triu(both))
        if len(a):
            yield pd.DataFrame({"a": a, "b": b, "dot": dot[a, b], "common": both[a, b].astype("int64")})

    return fn


def popular_item_similarity(ratings: DataFrame, top: int = 200) -> DataFrame:
    """Cosine similarity of every pair among the ``top`` movies with most
    distinct raters, over each user's current rating.

    Each user becomes one row of at most ``top`` (index, rating) entries.
    Every task sums the users' outer products into fixed ``top`` x ``top``
    matrices with numpy (Arrow batches in, one row per non-zero cell out),
    and a grouped sum merges the tasks; the diagonal gives each item's norm.
    Memory per task and the result are bounded by ``top`` squared, and no
    user's item pairs are ever emitted as rows.
    """
    cur = latest_rating_per_pair(ratings).where(F.col("rating").isNotNull()).select(
        "user_id", "item_id", "rating"
    )
    pop = (
        cur.groupBy("item_id").agg(F.count(F.lit(1)).alias("_u"))
        .orderBy(F.desc("_u"), F.asc("item_id"))
        .limit(top)
    )
    # at most ``top`` rows: index the popular items by ascending id
    pop = F.broadcast(pop.select(
        "item_id", (F.row_number().over(Window.orderBy(F.asc("item_id"))) - 1).cast("int").alias("idx")
    ))
    users = (
        cur.join(pop, "item_id")
        .groupBy("user_id")
        .agg(F.collect_list(F.struct("idx", F.col("rating").cast("double").alias("r"))).alias("v"))
        .select("v")
    )
    cells = users.mapInPandas(_partial_gram(top), "a int, b int, dot double, common bigint")
    gram = cells.groupBy("a", "b").agg(F.sum("dot").alias("dot"), F.sum("common").alias("common"))
    norms = gram.where(F.col("a") == F.col("b")).select(
        F.col("a").alias("i"), F.sqrt("dot").alias("norm")
    )
    ids = pop.select(F.col("idx").alias("i"), F.col("item_id"))
    pairs = gram.where(F.col("a") < F.col("b"))
    na, nb = norms.alias("na"), norms.alias("nb")
    ia, ib = ids.alias("ia"), ids.alias("ib")
    return (
        pairs.join(na, pairs["a"] == F.col("na.i"))
        .join(nb, pairs["b"] == F.col("nb.i"))
        .join(ia, pairs["a"] == F.col("ia.i"))
        .join(ib, pairs["b"] == F.col("ib.i"))
        .select(
            F.col("ia.item_id").alias("item_a"),
            F.col("ib.item_id").alias("item_b"),
            F.col("common").cast("bigint").alias("common"),
            (F.col("dot") / (F.col("na.norm") * F.col("nb.norm"))).alias("cosine"),
        )
    )
