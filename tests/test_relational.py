"""Test JDBC reads and writes against an embedded, in-process database."""

import pytest
from airledger.sources.jdbc import Database
from tests.support import get_physical_plan, collect_sorted_rows

# The data quality issues in these files are synthetic.
SOURCES = {
    "airlines.csv": "iata_code,airline\nAA,\nAA,Alpha\nAA,Again\nLONG,Long\nBB,Beta",
    "airports.csv": "iata_code,airport,latitude\nLAX,Lakeside,1.5\nSFO,Bay,north\n,Nameless,2",
    "flights_b.csv": "flight_number,airline\n4,BB\n4,BB\n5,NA",
    "flights_a.csv": "airline,origin_airport,flight_number,tail_number\n"
    "AA,LAX,9,𝒩𝒩𝒩𝒩𝒩𝒩𝒩𝒩𝒩𝒩\nAA,SFO,8,\nAA ,LAX,seven,\nAA,,6,N1  ",
}


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


@pytest.mark.parametrize("readers", [1, 3, 16])
def test_partitioned_read_returns_each_row_once(spark, database, readers):
    database.store(
        spark.range(-5, 95).selectExpr("id", "smallint(id % 2) AS odd"), "numbers"
    )
    odd_df = database.read("numbers", {"odd": "smallint"}, readers=readers).filter(
        "odd = 1"
    )
    assert odd_df.rdd.getNumPartitions() == readers
    assert "*EqualTo(odd,1)" in get_physical_plan(odd_df)
    assert collect_sorted_rows(odd_df) == [(number, 1) for number in range(1, 95, 2)]


def test_store_removes_duplicates_from_task_retry(spark, database, monkeypatch):
    original_write = database.write

    def write_with_task_retry(df, table, mode):
        original_write(
            df.union(df.filter("id < 3")) if mode == "overwrite" else df, table, mode
        )

    monkeypatch.setattr(database, "write", write_with_task_retry)
    assert database.store(spark.range(10), "numbers") == 10
    assert collect_sorted_rows(database.read("numbers", {"id": "bigint"})) == [
        (number,) for number in range(10)
    ]
