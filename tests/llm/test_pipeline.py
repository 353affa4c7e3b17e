"""The corpus pipeline, stage by stage on odd rows, and on an empty table."""

import corpus_pipeline
from pyspark.sql import functions as F

from advancescore.llm import secrets, simhash
from advancescore.llm.tokens import Encoder, tokenizer_folder


def test_every_stage_on_odd_rows(spark, odd_docs, prose, tmp_path):
    # a secret made up for the test, and copies of one text
    more = [(100 + i, f"{prose(300, 90)}\npassword: hunter2hunter2", "xx", f"src{i % 3}", 9, 1, "r", "s") for i in range(5)]
    odd_docs.union(spark.createDataFrame(more, odd_docs.schema)).write.parquet(f"{tmp_path}/documents.parquet")
    results, docs = {}, spark.read.parquet(f"{tmp_path}/documents.parquet")
    results["input"] = docs
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = results[name] = spark.read.parquet(f"{tmp_path}/{number}")
    known, single, masked, mixed, packed = list(results.values())[1:]
    assert all(df.columns == odd_docs.columns for df in (known, single, masked, mixed))
    dropped = results["input"].exceptAll(known.withColumn("lang", F.col("lang"))).where("lang IS NOT NULL AND length(text) BETWEEN 30 AND 10000")
    assert dropped.where("text RLIKE '[a-z] [a-z]'").count() == 0
    prints = {simhash.fingerprint(r["text"]) for r in known.select("text").collect()}
    kept = [simhash.fingerprint(r["text"]) for r in single.select("text").collect()]
    assert len(set(kept)) == len(kept) and all(any((p ^ k).bit_count() <= 9 for k in kept) for p in prints)
    assert masked.count() == single.count()
    assert masked.where("text LIKE '%hunter2%'").count() == 0 < masked.where(F.contains("text", F.lit(secrets.MASK))).count()
    assert mixed.select("text").exceptAll(masked.select("text").crossJoin(spark.range(20)).select("text")).count() == 0
    encoder = Encoder(tokenizer_folder())
    assert packed.agg(F.sum("length")).first()[0] == sum(len(encoder.ids(r["text"])) + 1 for r in mixed.select("text").collect())


def test_nothing_comes_of_nothing(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
