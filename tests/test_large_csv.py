import csv
import random

import pytest

from newsloom.errors import InvalidInputError
from newsloom.sources import large_csv
from newsloom.sources.tables import CSV_OPTIONS, read_articles, read_table
from tests.helpers import session_settings, collect_tuples

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "1",
}


def read_rows_in_order(spark, path):
    return [row[1:] for row in collect_tuples(read_articles(spark, str(path)))]


@pytest.mark.parametrize(
    ("line_end", "quoting"), [("\n", csv.QUOTE_ALL), ("\r\n", csv.QUOTE_MINIMAL)]
)
def test_parallel_read_preserves_rows_and_order(
    spark, tmp_path, line_end, quoting, caplog
):
    rng = random.Random(0)
    path = tmp_path / "articles.csv"
    fragments = [*'aaaé ,,""\n\n\r\\#\t\0🙂', "\r\n", '""', '","']
    rows = [
        [*("".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(2)), i]
        for i in range(600)
    ]
    rows[300][0] = "a record longer than several splits\n" * 300
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end, quoting=quoting).writerows(
            [["title", "a.b", "year"], *rows]
        )
    single_task_rows = read_rows_in_order(spark, path)
    with session_settings(spark, SMALL_SPLITS):
        assert (
            read_rows_in_order(spark, path)
            == single_task_rows
            == [(a or None, b or None, year) for a, b, year in rows]
        )
        assert (
            large_csv._read_numbered_lines(spark, str(path))
            .select("split")
            .distinct()
            .count()
            > 10
        )
    assert "one task" not in caplog.text


@pytest.mark.parametrize(
    "names", [["xaa", "xab", "xac", "xad"], ["start", "part-9", "part-10", "part-11"]]
)
@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_reads_multipart_csv_split_inside_quoted_fields(
    spark, tmp_path, names, broadcast_limit
):
    lines = (
        "id,text\n" + "".join(f'{i},"a,b\n\n""c"",d"\n' for i in range(400))
    ).splitlines(keepends=True)
    for name, part_lines in zip(
        names, [lines[:2], lines[2:603], [], lines[603:]], strict=True
    ):
        (tmp_path / name).write_text("".join(part_lines))
    with session_settings(
        spark, SMALL_SPLITS | {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        df = large_csv.read_in_parallel(
            spark, str(tmp_path), ["id", "text"], CSV_OPTIONS, "line"
        )
        assert collect_tuples(df) == [
            (3 * i, str(i), 'a,b\n\n"c",d') for i in range(400)
        ]


def test_blank_short_and_long_records_match_single_task_read(spark, tmp_path):
    path = tmp_path / "articles.csv"
    path.write_text(
        "row_id,title,url\n"
        + '1,a,b\n\n2,short\n3,too,many,fields\n4," \n\n",\n' * 100
        + "5,no,end"
    )
    single_task_rows = collect_tuples(read_table(spark, str(path)))
    with session_settings(spark, SMALL_SPLITS):
        assert (
            collect_tuples(read_table(spark, str(path))) == single_task_rows
            and len(single_task_rows) == 401
        )
        with pytest.raises(InvalidInputError, match="headline"):
            read_table(spark, str(path), ["headline"])


@pytest.mark.parametrize(
    "flaw", ['a 5" disk,x\nplain,x\na 3" disk,x\n', '"never closed,x\n']
)
def test_malformed_quoting_falls_back_to_single_task_read(
    spark, tmp_path, caplog, flaw
):
    # The quoting is intentionally malformed.
    path = tmp_path / "articles.csv"
    path.write_text("title,url\n" + "before,x\n" * 300 + flaw + "after,x\n" * 300)
    single_task_rows = read_rows_in_order(spark, path)
    with session_settings(spark, SMALL_SPLITS):
        assert read_rows_in_order(spark, path) == single_task_rows
    assert "one task" in caplog.text
