from pyspark.sql import Window
from pyspark.sql import functions as F

from pagestar.operators.sequence import dense_sequence, ordered_scan


def test_dense_sequence_across_buckets(spark):
    data = [("s1", f"f{i % 3}", i * 7) for i in range(40)] + [("s2", "g", 5), ("s2", "g", 1)]
    df = spark.createDataFrame(data, "site string, file string, pos long")
    got = dense_sequence(df, ["site"], ["file", "pos"], "id", bucket_rows=4)
    w = Window.partitionBy("site").orderBy("file", "pos")
    want = df.withColumn("id", F.row_number().over(w).cast("long"))
    key = lambda r: (r["site"], r["file"], r["pos"], r["id"])
    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))


def test_ordered_scan_brute_force(spark):
    # Two sites, several files, positions spread over several buckets of 3.
    names = ["x", "T", "y", "S", "T", "z", "w", "T", "q", "S", "r", "T", "u"]
    vals = [None, "a", "b", "c", None, "d", "e", "f", "g", "h", "i", "j", "k"]
    data = []
    for site, files in (("s1", ("f1", "f2")), ("s2", ("g1",))):
        for f in files:
            for i, (n, v) in enumerate(zip(names, vals)):
                if f == "f2" and i % 4 == 3:
                    continue
                data.append((site, f, i * 2, n, v))
    df = spark.createDataFrame(data, "site string, file string, pos long, name string, v string")
    got = {(r["site"], r["file"], r["pos"]): (r["seq"], r["last"], r["stop"]) for r in ordered_scan(
        df, ["site"], "file", "pos", F.col("name") == "T", "v", F.col("name") == "S",
        "seq", "last", "stop", bucket_rows=3).collect()}
    want = {}
    for site in ("s1", "s2"):
        rows = sorted((f, p, n, v) for s, f, p, n, v in data if s == site)
        for seq, (f, p, n, v) in enumerate(rows, start=1):
            before = [r for r in rows if r[0] == f and r[1] <= p and r[2] == "T"]
            stops = [r[1] for r in rows if r[0] == f and r[2] == "S"]
            want[(site, f, p)] = (seq, before[-1][3] if before else None, min(stops) if stops else None)
    assert got == want
