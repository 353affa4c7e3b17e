"""Column-level table transforms: renames, selection, suffixes, fills, casts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace all column names by position; the name count must equal the column count."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}: {list(names)}")
    return df.toDF(*names)


def select_drop(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Keep the named columns in the given order, then drop others by name."""
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop) if drop else out


def file_tag(file_name: str) -> str:
    """Tag of an extract file: its base name's last ``_`` token, cut at the first dot.

    ``extract/other/call_sms_201911_v2.csv`` gives ``v2``.
    """
    base = file_name.replace("\\", "/").rsplit("/", 1)[-1]
    return base.rsplit("_", 1)[-1].split(".", 1)[0]


def suffix_columns(df: DataFrame, key: str, tag: str) -> DataFrame:
    """Append ``_<tag>`` to every column except the key."""
    return df.select(*[F.col(c) if c == key else F.col(c).alias(f"{c}_{tag}") for c in df.columns])


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of integer and floating columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def fill_zero(df: DataFrame, subset: Sequence[str] | None = None, never: Sequence[str] = ()) -> DataFrame:
    """Turn NULL (and NaN in floating columns) into zero in numeric columns.

    ``subset`` limits the columns; names in ``never`` (such as the key) are
    never filled, even when numeric.
    """
    cols = numeric_columns(df, exclude=never) if subset is None else [c for c in subset if c not in never]
    return df.na.fill(0, subset=cols) if cols else df


def label_cast(df: DataFrame, target: str = "STATUS", label: str = "label") -> DataFrame:
    """Replace the integer outcome column by a double ``label`` column added last."""
    return df.withColumn(label, F.col(target).cast("double")).drop(target)
