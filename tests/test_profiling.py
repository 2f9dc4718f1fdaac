from condoflow.operators import profiling
from helpers import INBOX_SCHEMA, ts


def test_repeated_content_points_at_the_earliest_copy(spark):
    # Made-up inbox rows: b repeats a, c differs only by a line end, a is resent later.
    reg = spark.createDataFrame(
        [
            ("a.csv", ts("2024-01-01 00:00:00"), "h\n1\n"),
            ("b.csv", ts("2024-01-02 00:00:00"), "h\n1\n"),
            ("c.csv", ts("2024-01-03 00:00:00"), "h\r\n1\n"),
            ("a.csv", ts("2024-01-04 00:00:00"), "h\n1\n"),
            ("d.csv", ts("2024-01-01 00:00:00"), "h\n1\n"),
        ],
        INBOX_SCHEMA,
    )
    got = sorted((r.arquivo, r.chegada.day, r.primeiro_arquivo, r.primeira_chegada.day)
                 for r in profiling.repeated_file_content(reg).collect())
    assert got == [("a.csv", 4, "a.csv", 1), ("b.csv", 2, "a.csv", 1), ("d.csv", 1, "a.csv", 1)]
