"""From raw documents to packed training sequences.

The stages run one after another; each works on all that the one before it
kept, and its result is written to the shared folder before the next begins,
so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from advancescore.llm.jobs import SOURCE_WEIGHTS, documents
from advancescore.llm.language_id import fit_languages, in_known_language
from advancescore.llm.mixing import mix_sources
from advancescore.llm.packing import pack_documents
from advancescore.llm.secrets import without_live_secrets
from advancescore.llm.simhash import one_of_each_group
from advancescore.session import scratch_path
from advancescore.sources.files import file_system

#: Documents that are in no known language with this probability are left out.
LEAST_UNKNOWN_LANGUAGE = 0.75


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents in no language that the labelled ones have; without any label, only those without letters."""
    return in_known_language(docs, fit_languages(docs, unknown=True), LEAST_UNKNOWN_LANGUAGE)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return one_of_each_group(docs, shingle=3, radius=3)


def masked_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks secrets that look live; every document stays."""
    return without_live_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and drops documents so that sources come to their target weights."""
    return mix_sources(docs, SOURCE_WEIGHTS).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", without_near_duplicates),
    ("secret masking", masked_secrets),
    ("source mixing", mixed_sources),
    ("sequence packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir`` and return the packed pieces.

    A stage's result is removed once the next one is written.
    """
    docs, before = documents(spark, tables_dir), None
    for number, (_, stage) in enumerate(STAGES, start=1):
        path = scratch_path(spark, f"stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            files, written = file_system(spark, before)
            files.delete(written, True)
        before = path
    return docs
