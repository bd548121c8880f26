"""Python functions on many small groups of rows."""

from cellcast.operators.groups import apply_to_groups


def test_groups_are_whole_and_come_many_at_a_time(spark):
    rows = [(key, value) for key in [None, *map(str, range(40))] for value in range(1 + int(key or 2) % 9)]
    table = spark.createDataFrame(rows, "key string, value int").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    try:
        found = apply_to_groups(table, ["key"], lambda groups: [[[len(g), int(g["value"].sum()), len(groups)]] for g in groups], "n int, total int, at_once int")
        got = found.collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    sizes = {key: 1 + int(key or 2) % 9 for key, _ in rows}
    assert sorted((str(r.key), r.n, r.total) for r in got) == sorted((str(k), n, n * (n - 1) // 2) for k, n in sizes.items())
    assert max(r.at_once for r in got) > 1
