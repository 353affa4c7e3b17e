"""Who holds which secret: quoted credentials in repository files, by repository and owner.

A secret that a single owner holds is theirs to revoke; one that many owners
share is more likely a sample value out of a manual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advancescore.session import staged

#: A name, and ahead of it an assignment of a quoted value (group 2).  Only the name is consumed, so assignments may overlap.
QUOTED_ASSIGNMENT = r"""(?i:token|secret|password|key)(?=["']?[ \t]*+[=:][ \t]*+(["'])([A-Za-z0-9+/_-]{20,}+)\1)"""

#: The same report in DuckDB's SQL, which tries every place of a text where a name may begin.
SECRET_HOLDERS_SQL = r"""
WITH files AS (SELECT row_number() OVER () AS file, owner, repository, text FROM repo_files WHERE text IS NOT NULL),
places AS (SELECT file, owner, repository, text, unnest(range(1, length(text) + 1)) AS place FROM files),
tails AS (SELECT file, owner, repository, substr(text, place) AS tail FROM places WHERE lower(substr(text, place, 3)) IN ('tok', 'sec', 'pas', 'key')),
found AS (SELECT DISTINCT file, owner, repository, trim(regexp_extract(tail, '^(?i:token|secret|password|key)["'']?[ \t]*[=:][ \t]*("[A-Za-z0-9+/_-]{20,}"|''[A-Za-z0-9+/_-]{20,}'')', 1), '"''') AS secret FROM tails),
held AS (SELECT owner, repository, sha256(found.secret) AS secret, count(*) AS files FROM found WHERE found.secret <> '' GROUP BY ALL),
owned AS (SELECT secret, count(*) AS owners FROM (SELECT DISTINCT secret, owner FROM held) GROUP BY secret)
SELECT owner AS OWNER, repository AS REPOSITORY, secret AS SECRET_SHA256, files AS FILES, owners AS OWNERS FROM held JOIN owned USING (secret)
"""


def secret_holders(files: DataFrame, owner_col: str = "owner", repository_col: str = "repository", text_col: str = "text") -> DataFrame:
    """One row per owner, repository and secret: the files that hold it there, and its owners in the whole table.

    Each row of ``files`` is a file and counts once for a secret, however often
    it repeats it.  A NULL text holds nothing; a NULL owner or repository is a
    value of its own.  Only hashes of secrets leave the scan, and they are counted per
    repository before anything is compared across owners.
    """
    values = F.array_distinct(F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(QUOTED_ASSIGNMENT), F.lit(2)))
    found = files.select(F.col(owner_col).alias("OWNER"), F.col(repository_col).alias("REPOSITORY"), F.explode(values).alias("value"))
    held = staged(found.groupBy("OWNER", "REPOSITORY", F.sha2("value", 256).alias("SECRET_SHA256")).agg(F.count(F.lit(1)).alias("FILES")))
    owners = held.select("SECRET_SHA256", "OWNER").distinct().groupBy("SECRET_SHA256").agg(F.count(F.lit(1)).alias("OWNERS"))
    return held.join(owners, "SECRET_SHA256").select("OWNER", "REPOSITORY", "SECRET_SHA256", "FILES", "OWNERS")


def secret_ownership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets left in repository files, with the repositories and owners that hold each."""
    return secret_holders(spark.read.parquet(f"{tables_dir}/repo_files.parquet"))
