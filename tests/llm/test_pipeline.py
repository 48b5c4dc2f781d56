"""The corpus pipeline on the small tables, stage by stage."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from snapwright.llm.language import held_out
from snapwright.llm.tables import read_table, stored
from snapwright.sources.storage import work_root


def test_each_stage_takes_effect_and_keeps_the_rest(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    counts, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        if name == "packing":
            assert docs.columns == columns
        docs = stored(stage(spark, docs, medium_dir), "pipeline-test")
        counts.append(docs.select("doc_id").distinct().count())
    assert counts[0] >= counts[1] > counts[2] >= counts[3] > counts[4] == counts[5] > 0.6 * counts[0]
    assert counts[1] > 0.97 * counts[0]


def test_language_is_judged_by_the_text(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents").select(corpus_pipeline.COLUMNS)
    rnd = random.Random(4)
    noise = ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz     ", k=900)) for _ in range(20)]  # made up: no language
    odd = spark.createDataFrame([(-1 - i, t, None, "web", 900) for i, t in enumerate(noise)], docs.schema)
    odd = odd.withColumn("lang", F.when(held_out() & (F.col("doc_id") > -10), "en"))  # labels that are not learned from
    german = docs.where("lang = 'de' and n_chars > 1500").orderBy("doc_id").limit(5).withColumn("doc_id", F.col("doc_id") + 10**9)
    given = docs.unionByName(odd).unionByName(german.withColumn("lang", F.lit("en")))  # made up: wrong labels
    kept = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, given, medium_dir).select("doc_id", "lang").collect()}
    assert min(kept) >= 0
    assert [lang for i, lang in kept.items() if i >= 10**9].count("de") >= 4
    lettered = docs.where(F.col("text").rlike(r"\p{L}")).count()
    assert sum(i < 10**9 for i in kept) >= 0.999 * lettered
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.identify_language(spark, unlabelled, medium_dir).count() == lettered


def test_repeated_rows_and_empty_tables(spark, medium_dir, scratch):
    docs = read_table(spark, medium_dir, "documents").limit(60)
    docs.unionByName(docs).write.parquet(f"{scratch}/documents.parquet")
    read_table(spark, medium_dir, "benchmark").write.parquet(f"{scratch}/benchmark.parquet")

    def tables():  # checkpoints of Spark itself go when it does
        return {f for f in os.listdir(work_root(spark).removeprefix("file:")) if not f.startswith("rdd-")}

    before = tables()
    pieces = corpus_pipeline.run(spark, scratch)
    kept = pieces.groupBy("doc_id").agg(F.countDistinct("doc_tokens").alias("n"), F.sum("length").alias("tokens"), F.max("doc_tokens").alias("all")).collect()
    assert kept and all(r.n == 1 and r.tokens == r["all"] for r in kept)
    assert [f.startswith("corpus-packing") for f in tables() - before] == [True]
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0).select(corpus_pipeline.COLUMNS), medium_dir).isEmpty(), name


def test_a_long_text_full_of_benchmark_passages_goes(spark, scratch):
    item = " ".join(f"a{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, " ".join([item] * 1000), "en", "web", 1), (2, "nothing of it", "en", "web", 13)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    assert [r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, scratch).collect()] == [2]


def test_texts_stay_in_place_while_benchmark_passages_are_looked_for(spark, scratch, capsys):
    item = " ".join(f"a{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    rows = [(1, item, "en", "web", 1), (2, "nothing of it", "en", "web", 13), (None, "no id", "en", "web", 5)]

    def stage(given):
        spark.createDataFrame(given, schema).write.mode("overwrite").parquet(f"{scratch}/documents.parquet")
        return corpus_pipeline.drop_contaminated(spark, read_table(spark, scratch, "documents"), scratch)

    kept = stage(rows)
    assert {r.doc_id for r in kept.collect()} == {2, None}
    kept.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out.split("Initial Plan")[0]
    assert sorted(str(r.doc_id) for r in stage(rows * 3).collect()) == ["2", "None"]
