"""Strike load and incident requests on small hand-made deliveries."""

import datetime as dt
from relweave.plans import strikes as S


def test_ids_do_not_depend_on_partitioning(spark):
    import os
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "strike_reports.parquet")
    results = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            load = S.load_strikes(spark.read.parquet(path).repartition(int(parts)))
            results.append((sorted(tuple(r) for r in load.airports.collect()),
                            sorted((r.rid, r.origin) for r in load.incidents.collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
