"""Small shared builders for the tests."""

from quoteworks.schemas import QUOTE_SCHEMA

# Invented quote rows: a flat day, a second exchange, a lower-case symbol,
# tied totals, a total above 32 bits, numeric against text order.
SAMPLE_QUOTES = [
    ("X", "AAA", "2020-01-02", 10.00, 11.50, 9.50, 11.00, 400, 10.90),
    ("X", "AAA", "2020-01-03", 11.25, 11.75, 10.00, 10.50, 500, 10.40),
    ("Y", "AAA", "2020-01-06", 10.50, 10.75, 10.25, 10.50, 100, 10.45),
    ("X", "BBB", "2020-01-02", 20.00, 22.00, 19.00, 21.00, 1000, 20.50),
    ("X", "CCC", "2020-01-02", 5.00, 5.50, 4.00, 4.50, 2000000000, 4.40),
    ("X", "CCC", "2020-01-03", 4.50, 6.00, 4.25, 5.75, 2000000000, 5.70),
    ("X", "aaa", "2020-01-03", 1.00, 2.00, 0.50, 1.50, 90, 1.50),
]

# Invented ratings (user, item, rating, ts); timestamps run backwards so
# that ordering by time instead of position shows up.
SAMPLE_RATINGS = [
    (2, 30, 4, 1000), (10, 5, 3, 990), (2, 4, 5, 980), (1, 7, 2, 970), (10, 9, 1, 960),
    (2, 100, 3, 950), (10, 2, 4, 940), (2, 8, 2, 930), (3, 6, 5, 920), (3, 1, 4, 910),
]


def quotes_df(spark, rows=SAMPLE_QUOTES):
    return spark.createDataFrame(rows, QUOTE_SCHEMA)


def ratings_df(spark, rows=SAMPLE_RATINGS):
    data = [(i + 1,) + r for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "pos bigint, user_id bigint, item_id bigint, rating int, ts bigint")


def tsv(path, lines, name="part-00000.txt"):
    import os

    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", newline="") as f:
        f.write("".join(lines))
    return path


def read_folder_lines(path):
    import glob
    import os

    out = []
    for p in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(p, newline="") as f:
            out += f.read().splitlines()
    return out
