"""Landed CSV lines: positional fields, malformed lines, NULL tokens and load-once files."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillhouse.sources.landing import parse_landing_lines, read_landing_files, read_landing_stream

# Made-up landed lines for the test.
LINES = [
    ("incoming/customers/2024-01-01/a.csv", 1, "customer_id,name,city,signup_date"),
    ("incoming/customers/2024-01-01/a.csv", 2, "1,Ann,Pune,2023-01-10"),
    ("incoming/customers/2024-01-01/a.csv", 3, "2,NULL,,null"),
    ("incoming/customers/2024-01-01/a.csv", 4, ""),
    ("incoming/customers/2024-01-01/a.csv", 5, "3,Bo,Goa"),
    ("incoming/customers/2024-01-01/a.csv", 6, "4,\"Lee, Ann\",Goa,2023-01-01"),
    ("incoming/customers/2024-01-01/a.csv", 7, "5, Cy ,\"Goa\",Null"),
    ("incoming/orders/2024-01-02/b.csv", 1, "order_id,customer_id,order_date,total_amount"),
    ("incoming/orders/2024-01-02/b.csv", 2, "100,1,2024-01-01,5,extra"),
    ("incoming/orders/2024-01-02/b.csv", 3, "101,1,2024-01-01,5"),
]


def test_parse_lines(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")
    got = sorted(tuple(r) for r in parse_landing_lines(df).collect())
    assert got == [
        ("customers", "incoming/customers/2024-01-01/a.csv", 2, "1", "Ann", "Pune", "2023-01-10"),
        ("customers", "incoming/customers/2024-01-01/a.csv", 3, "2", None, None, None),
        ("customers", "incoming/customers/2024-01-01/a.csv", 7, "5", " Cy ", "\"Goa\"", "Null"),
        ("orders", "incoming/orders/2024-01-02/b.csv", 3, "101", "1", "2024-01-01", "5"),
    ]


def test_files_and_stream_load_each_name_once(spark, scratch):
    folder = scratch / "incoming" / "customers" / "2024-01-01"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text("customer_id,name,city,signup_date\n1,Ann,Pune,2023-01-10\n2,Bo,Goa,2023-02-01\n")
    batch = read_landing_files(spark, str(folder))
    assert sorted(r["line_no"] for r in parse_landing_lines(batch).collect()) == [2, 3]

    out = str(scratch / "loaded")
    ckpt = str(scratch / "ckpt")

    def run():
        q = (parse_landing_lines(read_landing_stream(spark, str(folder)))
             .writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
             .trigger(availableNow=True).start())
        q.awaitTermination()

    run()
    run()  # a restart with no new file loads nothing
    (folder / "a_resent.csv").write_text((folder / "a.csv").read_text())
    run()  # a copy under a new name loads again
    loaded = spark.read.parquet(out)
    names = [r[0] for r in loaded.groupBy(F.regexp_extract("file_name", r"([^/]+)$", 1)).count().orderBy(F.lit(1)).collect()]
    assert sorted(names) == ["a.csv", "a_resent.csv"]
    assert loaded.count() == 4
