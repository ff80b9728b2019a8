"""Loading whole deliveries and erasing a user, on lines made up for the tests."""

from __future__ import annotations

from pathlib import Path

import pytest
from cinelytics.plans.delivery import erase_user_data, load_delivery, write_without_user
from cinelytics.sources.tables import RATINGS_SCHEMA, RAW_LINES_SCHEMA, TAGS_SCHEMA, TableSet

FILES = {
    ("movies", "m.txt"): ["movie;title;genres", "1;Old;Drama", "2;New;Drama", "2;Newer;Drama", "broken"],
    ("movies_csv", "m.csv"): ["movie,title,genres", '2,"Newer",Drama', "3,Third,Comedy"],
    ("ratings", "r.csv"): ["user,movie,rating,ts", "7,1,4.0,100", "7,1,4,100", "8,1,3.5,100", "07,x", ""],
    ("tags", "t.csv"): ["7,1,fun,100", '"7",1,"a, b",100', "77,1,fun,100", "7,1,a,b,100"],
}


@pytest.fixture()
def raw(spark):
    rows, line_id = [], 0
    for (feed, name), lines in FILES.items():
        for no, line in enumerate(lines, 1):
            line_id += 1
            rows.append((line_id, feed, name, no, line))
    return spark.createDataFrame(rows, RAW_LINES_SCHEMA)


def test_erased_user_is_gone_and_all_else_stays(spark, raw, scratch):
    before, after = TableSet(spark, f"{scratch}/before"), TableSet(spark, f"{scratch}/after")
    raw.write.parquet(before.path("raw_lines"))
    spark.createDataFrame([(7, "1", "4", 1, None), (77, "1", "4", 1, None), (None, "1", "4", 1, None)],
                          RATINGS_SCHEMA).write.parquet(before.path("ratings"))
    spark.createDataFrame([(8, "1", "fun", 1, None)], TAGS_SCHEMA).write.parquet(before.path("tags"))
    erased = {r.name: (r.kind, r.rows_before, r.rows_erased, r.rows_left)
              for r in erase_user_data(spark, before.root, 7).collect()}
    assert erased == {"ratings": ("table", 3, 1, 2), "tags": ("table", 1, 0, 1), "m.txt": ("file", 5, 0, 5),
                      "m.csv": ("file", 3, 0, 3), "r.csv": ("file", 6, 3, 3), "t.csv": ("file", 4, 3, 1)}
    write_without_user(spark, before.root, after.root, "7")
    assert [r.line for r in after.raw_lines().where("feed = 'ratings'").orderBy("line_no").collect()] == [
        "user,movie,rating,ts", "8,1,3.5,100", ""]
    assert all(r.rows_erased == 0 for r in erase_user_data(spark, after.root, 7).collect())
    assert after.ratings().count() == 2
