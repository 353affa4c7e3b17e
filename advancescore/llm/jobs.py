"""The corpus jobs: each reads its table from a folder and applies one operator with production settings.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame over the whole
table.  ``documents`` has doc_id, text, lang, source and n_chars; ``pages``
has page_id, url and html; ``embeddings`` has vec_id, embedding and label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advancescore.llm.language_id import fit_languages, identify_language
from advancescore.llm.mixing import mix_sources
from advancescore.llm.packing import pack_documents
from advancescore.llm.private_data import find_private_data
from advancescore.llm.quality import compression_quality
from advancescore.llm.ring import shard_on_ring
from advancescore.llm.secrets import find_secrets
from advancescore.llm.simhash import near_duplicate_groups
from advancescore.llm.url_filter import ALLOW, article_hash, block_listed, copying_addresses, with_rules
from advancescore.llm.vector_codes import codebook_digest, compress_vectors, with_group_error
from advancescore.llm.whitening import whiten
from advancescore.session import staged

#: Shares of the text that single sources are to have; the others keep their proportions in the rest.
SOURCE_WEIGHTS = {"src0": 0.15, "src1": 0.08, "src2": 0.08}
#: Host and path prefix, and what happens to pages under it.
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents, repeated so that sources come to their target weights, in shuffled order."""
    return mix_sources(documents(spark, tables_dir), SOURCE_WEIGHTS)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page its host, path, the rule that fits best and whether it is allowed.

    The list for pages without a rule comes from the pages themselves:
    addresses and hosts that repeat articles of other allowed pages.
    """
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    judged = staged(with_rules(pages, URL_RULES, kept={"article": article_hash(F.col("html").cast("string"))}))
    listed = staged(copying_addresses(judged.where(F.coalesce("verdict", F.lit(ALLOW)) == ALLOW)))
    return block_listed(judged, listed).drop("article")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the secrets in its text, those that look live apart."""
    return find_secrets(documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its repetition counts, compression ratio and whether it is kept."""
    return compression_quality(documents(spark, tables_dir))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its shard and slot; the 40 shards' row counts are at most one apart."""
    placed = shard_on_ring(documents(spark, tables_dir), shards=40, slack=0.0)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document its place in a sequence of at most 2,048 tokens, with a checksum of its ids."""
    pieces = pack_documents(documents(spark, tables_dir), window=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def held_out(id_col: str = "doc_id"):
    """Documents that no model learns from: a third, by the checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the predicted language; a third of the documents is held out of the training."""
    docs = documents(spark, tables_dir)
    net = fit_languages(docs.where(~held_out()))
    return identify_language(docs, net).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its SimHash of 3-word shingles and its group: links of at most 3 differing bits."""
    return near_duplicate_groups(documents(spark, tables_dir), shingle=3, radius=3).select("doc_id", "fingerprint", "component_id")


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the personal data in its text, by form and by context."""
    return find_private_data(documents(spark, tables_dir))


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/embeddings.parquet")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding its code of eight parts, what the code gets wrong, and that added up over its label."""
    coded, books = compress_vectors(embeddings(spark, tables_dir), parts=8, entries=16, rounds=6, scale=4096)
    return with_group_error(coded).select(
        F.col("id").alias("vec_id"),
        F.array_join(F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.lit(codebook_digest(books)).alias("codebooks_sha256"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding and principal component, up to four, its whitened coordinate.

    ``deviation`` is NULL where it doesn't fit in 64 bits, which takes about
    ten million distinct vectors of length one.
    """
    white = whiten(embeddings(spark, tables_dir), components=4, scale=256)
    placed = white.select("*", F.posexplode(F.arrays_zip("white", "explained")).alias("at", "along"))
    return placed.select(
        F.col("id").alias("vec_id"),
        (F.col("at") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("bigint").alias("deviation"),
        F.col("along.white").alias("whitened"),
        F.col("along.explained").alias("explained"),
        "identity_error",
    )
