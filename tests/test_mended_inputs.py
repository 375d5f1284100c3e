"""Inputs at the edge of what jobs accept: white space, blank lines, large ids, few raters."""

import os
import random

import pytest
from helpers import SAMPLE_QUOTES, quotes_df

from quoteworks.operators import models, quality, ratings
from quoteworks.sources.ratings_text import read_ratings


def test_any_white_space_around_a_symbol_is_trimmed(spark):
    row = list(SAMPLE_QUOTES[0])
    row[1] = "AAA\t\r"
    got = quality.clean_quotes(quotes_df(spark, [SAMPLE_QUOTES[0], tuple(row)])).collect()
    assert [r.symbol for r in got] == ["AAA"]


@pytest.mark.parametrize("line", ["", "1\t2\t3"])
def test_blank_and_short_rating_lines_are_errors(spark, scratch, line):
    path = os.path.join(scratch, "ratings.tsv")
    with open(path, "w") as f:
        f.write(f"1\t2\t3\t4\n{line}\n5\t6\t\t8\n")
    with pytest.raises(Exception, match="too few fields"):
        read_ratings(spark, [path]).collect()


def test_distinct_raters_of_thinly_rated_movies(spark):
    rows = [(movie, rater * 7919 + movie) for movie in range(300) for rater in range(movie % 25 + 1)]
    got = ratings.approx_distinct_raters(spark.createDataFrame(rows, "item_id long, user_id long")).collect()
    assert all(abs(r.est_raters - (r.item_id % 25 + 1)) <= 0.05 * (r.item_id % 25 + 1) for r in got)


def test_factor_model_takes_ids_beyond_32_bits(spark):
    rnd = random.Random(1)
    rows = [(i + 1, (1 << 40) + rnd.randrange(20), (1 << 35) + rnd.randrange(15), rnd.randrange(1, 6), 0) for i in range(600)]
    log = spark.createDataFrame(rows, "pos long, user_id long, item_id long, rating int, ts long")
    got = models.factorization_fold_errors(log, k=2, iterations=1, bias_rounds=1).collect()
    assert sorted(r.fold for r in got) == [1, 2] and all(r.scored == 300 for r in got)
