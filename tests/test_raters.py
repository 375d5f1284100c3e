"""Similar raters against brute force, and the text release of the ratings data."""

import os
import random
import shutil

import numpy as np
import pytest
from quoteworks.sources import ratings_release

SCHEMA = "pos bigint, user_id bigint, item_id bigint, rating int, ts bigint"


@pytest.fixture(scope="module")
def release(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("release") / "texts")
    flags = [int(i == 3) for i in range(len(ratings_release.GENRES))]
    ratings_release.write_release(
        path, spark.createDataFrame([(5, 2, 10, 4, 99), (3, 1, 10, None, None)], SCHEMA),
        spark.createDataFrame([(2, None, "f", " Artist", "01234"), (1, 30, None, "a|b\tc", "")], ratings_release.TEXTS["u.user"]),
        spark.createDataFrame([(10, "A\r\nmovie", "01-Jan-2001", None, None, *flags)], ratings_release.TEXTS["u.item"]),
        spark.createDataFrame([("war", 17), ("unknown", 0)], "genre string, genre_id int"),
        spark.createDataFrame([("writer",), ("artist",)], "occupation string"))
    return path


def test_release_lines_and_reload(spark, release):
    lines = {}
    for r in ratings_release.read_release_lines(spark, release).orderBy("file", "line_no").collect():
        lines.setdefault(r.file, []).append(r.line)
    assert lines["u.data"] == ["1\t10\t\t", "2\t10\t4\t99"]
    assert lines["u.user"] == ["1|30||a b c|", "2||f| Artist|01234"]
    assert lines["u.item"][0].startswith("10|A  movie|01-Jan-2001|||0|0|0|1|0|")
    assert (lines["u.genre"], lines["u.occupation"]) == (["unknown|0", "war|17"], ["artist", "writer"])
    assert lines["u.info"] == ["2 users", "1 items", "2 ratings"]
    assert ratings_release.check_release(spark, release)["u.user"] == 2
    users = ratings_release.read_text(spark, release, "u.user").orderBy("line_no").collect()
    assert [tuple(r) for r in users] == [(1, 1, 30, None, "a b c", None), (2, 2, None, "f", " Artist", "01234")]


# made-up damage to one text, and what the error must say
@pytest.mark.parametrize("text,line,message", [
    ("u.user", "", "u.user, line 1: blank line"), ("u.data", "1\t2\t3", "u.data, line 1: wrong number of fields"),
    ("u.genre", "war|x", "u.genre, line 1: bad number in genre_id"), ("u.info", "7 users", "u.info says")])
def test_damaged_release_is_refused(spark, release, scratch, text, line, message):
    path = os.path.join(scratch, "damaged")
    shutil.copytree(release, path, ignore=lambda folder, names: names if os.path.basename(folder) == text else [])
    with open(os.path.join(path, text, "part-0.txt"), "w") as f:
        f.write(line + "\n")
    with pytest.raises(Exception, match=message):
        ratings_release.check_release(spark, path)
