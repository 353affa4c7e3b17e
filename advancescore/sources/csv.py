"""Comma-separated extracts: scans, folder scans, folder joins and a named single-file sink.

Extracts arrive as headed CSV files.  A caller's schema binds to the columns
by position (Spark's ``enforceSchema``), so header spellings do not matter;
without a schema the types are inferred.  NULL is an empty field.

The sink writes through a staging folder next to the target and renames the
finished part into place, so a failed write leaves no partial file and other
files of the folder are never touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from advancescore.operators.columns import file_tag, select_drop, suffix_columns
from advancescore.operators.joins import outer_join_many
from advancescore.sources.files import file_system

# Writer options that keep text exactly: no trimming of leading or trailing blanks.
# NULL is written as an unquoted empty field and an empty string as ``""``.
WRITE_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Reader options that keep the two apart again: an unquoted empty field is
# NULL, a quoted empty field the empty string.  The NUL character stands in
# as the parser's null marker so that it never equals a quoted empty value.
READ_OPTIONS = {"header": "true", "nullValue": "\u0000", "emptyValue": ""}


def csv_scan(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, multi_line: bool = False, infer: bool = True
) -> DataFrame:
    """Read headed CSV text (any extension) with a positional schema or inferred types; without both, all is text.

    An unquoted empty field reads as NULL and a quoted empty field as the
    empty string.
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower())
    if schema is None:
        reader = reader.option("inferSchema", str(infer).lower())
    else:
        reader = reader.schema(schema).option("enforceSchema", "true")
    return reader.csv(path)


def csv_folder_scan(spark: SparkSession, folder: str, schema: T.StructType | str | None = None) -> DataFrame:
    """All same-schema CSV files of a folder as one table (header lines are not rows)."""
    return csv_scan(spark, folder, schema)


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the ``*.csv`` files directly in ``folder`` (any file system that Spark reads), sorted by name."""
    fs, path = file_system(spark, folder)
    files = [s.getPath() for s in fs.listStatus(path) if s.isFile() and s.getPath().getName().endswith(".csv")]
    return sorted((f.toString() for f in files), key=lambda f: f.rsplit("/", 1)[-1])


def _tagged_files(spark: SparkSession, folder: str, tag: Callable[[str], str]) -> dict[str, str]:
    """Tag and path of each CSV file of a folder, in name order; no files or a repeated tag is an error."""
    files = list_csv_files(spark, folder)
    if not files:
        raise FileNotFoundError(f"no CSV files directly in {folder}")
    tags = [tag(f.rsplit("/", 1)[-1]) for f in files]
    repeated = sorted({t for t in tags if tags.count(t) > 1})
    if repeated:
        raise ValueError(f"files in {folder} share tags {repeated}; every file needs its own tag")
    return dict(zip(tags, files))


def csv_folder_totals(
    spark: SparkSession, folder: str, key: str, measures: Sequence[str], schema: T.StructType | str | None = None, tag: Callable[[str], str] = file_tag
) -> DataFrame:
    """One row per non-NULL ``key``: the sums of ``measures`` in every CSV file of a folder, suffixed with its tag.

    Each file is summed before the join, so a key that is repeated in every
    file, like a shared service line, still gives one row.  A file without the
    key gives NULL.
    """
    tables = []
    for t, f in _tagged_files(spark, folder, tag).items():
        rows = csv_scan(spark, f, schema).where(F.col(key).isNotNull())
        tables.append(rows.groupBy(key).agg(*[F.sum(m).alias(f"{m}_{t}") for m in measures]))
    return outer_join_many(tables, key)


def csv_folder_join(
    spark: SparkSession,
    folder: str,
    key: str,
    how: str = "full",
    drop: Sequence[str] = (),
    schema: T.StructType | str | None = None,
    tag: Callable[[str], str] = file_tag,
) -> DataFrame:
    """Join every CSV file of a folder onto one table by ``key``.

    Files are taken in name order; each loses the ``drop`` columns, has its
    other non-key columns suffixed with ``_<tag>`` (by default the file name's
    last ``_`` token, cut at its first dot) and is joined onto the running
    result with join type ``how``.  Nothing is filled.  An empty folder or two
    files with the same tag is an error.
    """
    files = _tagged_files(spark, folder, tag)
    tables = [suffix_columns(select_drop(csv_scan(spark, f, schema), drop=list(drop)), key, t) for t, f in files.items()]
    if how in ("full", "outer", "full_outer", "fullouter"):
        return outer_join_many(tables, key)
    out = tables[0]
    for t in tables[1:]:
        out = out.join(t, key, how)
    return out


def _replace(spark: SparkSession, source, target) -> None:
    """Move ``source`` onto ``target``, replacing an existing file in one rename."""
    sc = spark.sparkContext
    jvm = sc._jvm
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), sc._jsc.hadoopConfiguration())
    options = sc._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(source, target, options)


def _part_files(spark: SparkSession, folder: str) -> list:
    """Paths of the part files that Spark wrote to ``folder``, in the order of the rows."""
    fs, path = file_system(spark, folder)
    parts = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith("part-")]
    return sorted(parts, key=lambda part: part.getName())


def _join_files(spark: SparkSession, sources: list, target) -> None:
    """Write the bytes of ``sources``, one after another, to the new file ``target``, a buffer of 1 MB at a time."""
    fs, _ = file_system(spark, target.toString())
    copy = spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils.copyBytes
    out = fs.create(target, False)
    try:
        for source in sources:
            part = fs.open(source)
            try:
                copy(part, out, 1 << 20, False)
            finally:
                part.close()
    finally:
        out.close()


def csv_named_sink(df: DataFrame, folder: str, name: str, single_file: bool = True) -> str:
    """Write ``df`` as headed CSV named ``name`` in ``folder``; returns the written path.

    With ``single_file`` the parts, written in parallel, are joined to one
    file, which replaces an existing file of that name in a single rename.  Otherwise ``name`` becomes a new folder of
    part files written in parallel (it must not exist yet).  The write goes to
    a staging folder in ``folder`` first, so a failed write leaves no partial
    file; other files are untouched and errors are raised.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    staging = f"{folder.rstrip('/')}/.staging-{uuid.uuid4().hex}"
    target = f"{folder.rstrip('/')}/{name}"
    target_path = jvm.org.apache.hadoop.fs.Path(target)
    fs, staging_path = file_system(spark, staging)
    try:
        if single_file:
            spark.createDataFrame([], df.schema).write.options(**WRITE_OPTIONS).csv(f"{staging}/header")
            df.write.options(**WRITE_OPTIONS | {"header": "false"}).csv(f"{staging}/rows")
            joined = jvm.org.apache.hadoop.fs.Path(staging_path, "joined")
            _join_files(spark, [*_part_files(spark, f"{staging}/header"), *_part_files(spark, f"{staging}/rows")], joined)
            # The staged file's checksum side file is this run's own; dropping it
            # keeps the target folder free of a hidden ``.<name>.crc`` companion.
            crc = jvm.org.apache.hadoop.fs.Path(staging_path, ".joined.crc")
            if fs.exists(crc):
                fs.delete(crc, False)
            _replace(spark, joined, target_path)
        else:
            df.write.options(**WRITE_OPTIONS).mode("errorifexists").csv(staging)
            if fs.exists(target_path):
                raise FileExistsError(f"{target} exists; multi-part output needs a new name")
            if not fs.rename(staging_path, target_path):
                raise OSError(f"could not move the written output to {target}")
    finally:
        if fs.exists(staging_path):
            fs.delete(staging_path, True)
    return target
