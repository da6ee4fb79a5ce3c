"""The corpus pipeline end to end, on rows made up for the test."""
import random

import corpus_pipeline

# Invented insults, benchmark passage and credential.
SECRET = 'password = "abcdefghijklmnop12"'


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(11)
    make = lambda n: " ".join(f"w{rng.randint(0, 5000)}" for _ in range(n))
    texts = [f"{make(60)} {'moron idiot' if i % 6 == 0 else ''} {make(5)}" for i in range(240)]
    item = make(30)
    texts += [texts[1], f"{make(40)} {item} {make(9)}", f"{make(50)} {SECRET}", None]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 6 == 0)) for i in range(240)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append({r.doc_id: r.text for r in docs.collect()})
    clean = {i for i in range(244) if i >= 240 or i % 6}
    assert [set(k) for k in kept[:4]] == [clean, clean - {240}, clean - {240, 241}, clean - {240, 241}]
    assert kept[3][242].endswith("[secret]\"") or kept[3][242].endswith("[secret]")
    assert set(kept[4]) <= set(kept[3])


def test_rows_that_share_an_id_are_judged_each_by_their_own_text(spark, tmp_path):
    """Null and repeated doc_ids: only the toxic, copied and leaked texts go, and no row is multiplied."""
    rng = random.Random(12)
    make = lambda n: " ".join(f"w{rng.randint(0, 5000)}" for _ in range(n))
    labelled = [(i, f"{make(60)} {'moron idiot' if i % 6 == 0 else ''}", "en", "s0", 1) for i in range(1000, 1240)]
    item, copied = make(30), make(60)
    bad = [f"{make(40)} moron idiot", f"{make(40)} {item} {make(9)}"]
    rows = []
    for doc_id in (None, 7):
        good = [make(50) for _ in range(4)]
        rows += [(doc_id, t, "en", "s0", len(t)) for t in [*good, *bad, copied, copied]]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(labelled, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 6 == 0)) for i, *_ in labelled], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = sorted((str(r[0]), r[1]) for r in rows if r[1] not in [*bad, copied]) + [("7", copied)]

    docs = spark.createDataFrame(rows, schema)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    assert sorted((str(r.doc_id), r.text) for r in docs.collect()) == sorted(expected)
    assert docs.columns == [*schema.replace(" bigint", "").replace(" string", "").split(", "), "size", "target", "taken"]

    alone = corpus_pipeline.mix(spark, spark.createDataFrame(rows, schema), str(tmp_path))
    assert alone.count() == len(rows)


def test_clashing_columns_and_empty_tables(spark, tmp_path):
    """Columns named like the pipeline's own are kept as they are; without documents no stage gives any."""
    schema = ("doc_id bigint, text string, lang string, source string, n_chars bigint, row_key int, size string, target int, taken int, "
              "row int, key int, n int, score double")
    rows = [(k, f"some plain words number {k} with nothing wrong in them at all", "en", "s", 1, 5, "x", k, 7, 1, 1, 1, 0.5) for k in range(6)]
    for name, some, columns in (("documents", rows, schema), ("labels", [(1, 1, 0)], "doc_id bigint, quality int, toxic int"),
                                ("benchmark", [(1, "an item of eight words that nothing has")], "item_id bigint, text string")):
        spark.createDataFrame(some, columns).write.parquet(f"{tmp_path}/{name}.parquet")
    docs = full = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, full.limit(0), str(tmp_path)).count() == 0
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    assert docs.columns == [*full.columns, "mix_size", "mix_target", "mix_taken"]
    assert sorted(map(tuple, docs.select(*full.columns).drop("n_chars").collect())) == sorted(map(tuple, full.drop("n_chars").collect()))
