"""Cleaning of the origination table: sentinels, label encoding, imputation, selection.

Fitted steps (vocabularies, medians) take their statistics from training loans
only and apply them to every split; only the statistics reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanscope.functions.columns import flag, trim_space
from loanscope.functions.quantiles import column_medians

# Unknown-value codes applied by default.  The codes of MI_Pct (999) and the
# monthly EstimatedLTV (999) stay in the data unless asked for.
NUMERIC_SENTINELS = {"CreditScore": 9999, "OriginalDTI": 999, "OriginalLTV": 999}
ALL_NUMERIC_SENTINELS = {**NUMERIC_SENTINELS, "MI_Pct": 999}
CATEGORY_SENTINEL_COLUMNS = ["FirstTimeHomebuyerFlag", "OccupancyStatus", "LoanPurpose", "Channel", "PropertyType"]
CATEGORY_SENTINEL_CODES = ["9", "99"]
MISSING_TEXT = "MISSING"
UNKNOWN_TEXT = "UNKNOWN"
KEY_COLUMNS = ("loan_id", "split", "target")


def sentinel_map(codes: DataFrame, kind: str = "numeric", default_only: bool = True) -> dict[str, str]:
    """``column -> code`` from the sentinel_codes table (a handful of rows)."""
    q = codes.where(F.col("kind") == kind)
    if default_only:
        q = q.where(F.col("applied_by_default"))
    return {r["column_name"]: r["code"] for r in q.collect()}


def numeric_sentinels(df: DataFrame, codes: dict[str, int | str] | None = None) -> DataFrame:
    """A stored value equal to its column's code becomes NULL and ``<col>_missing`` is 1.

    Any other value, NULL included, is kept with flag 0.  Codes for absent
    columns are ignored.
    """
    codes = dict(NUMERIC_SENTINELS if codes is None else codes)
    exprs = {}
    for c, code in codes.items():
        if c not in df.columns:
            continue
        hit = F.col(c).eqNullSafe(F.lit(code).cast(df.schema[c].dataType))
        exprs[f"{c}_missing"] = flag(hit).cast("int")
        exprs[c] = F.when(hit, F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c))
    return df.withColumns(exprs) if exprs else df


def category_sentinels(df: DataFrame, cols: Sequence[str] = CATEGORY_SENTINEL_COLUMNS,
                       codes: Sequence[str] = CATEGORY_SENTINEL_CODES) -> DataFrame:
    """Text that trims to one of ``codes`` becomes NULL with ``<col>_missing`` = 1; other text is untouched."""
    exprs = {}
    for c in cols:
        if c not in df.columns:
            continue
        hit = trim_space(F.col(c)).isin(*codes)
        exprs[f"{c}_missing"] = flag(hit).cast("int")
        exprs[c] = F.when(hit, F.lit(None).cast("string")).otherwise(F.col(c))
    return df.withColumns(exprs) if exprs else df


def string_columns(df: DataFrame, exclude: Iterable[str] = KEY_COLUMNS) -> list[str]:
    ex = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in ex]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = KEY_COLUMNS) -> list[str]:
    ex = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in ex and not f.name.endswith("_missing")]


def fit_vocabularies(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, value, code)``: distinct train values plus UNKNOWN, coded by sorted position.

    NULL reads as MISSING.  Sorting is by Unicode code point (binary collation),
    case-sensitive, white space significant.  One unpivot, one distinct, one
    window per column over the (small) vocabulary.
    """
    from pyspark.sql import Window

    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit(MISSING_TEXT)).alias("value")) for c in cols
    ])).alias("_kv")).select("_kv.column", "_kv.value").distinct()
    spark = train.sparkSession
    unknown = spark.createDataFrame([(c, UNKNOWN_TEXT) for c in cols], "column string, value string")
    vocab = long.unionByName(unknown).distinct()
    w = Window.partitionBy("column").orderBy(F.col("value").cast("binary"))
    return vocab.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


# Vocabularies up to this many entries (all columns together) are applied as
# literal maps inside the projection; larger ones are applied by joins.
LITERAL_VOCABULARY_LIMIT = 50_000


def apply_vocabularies(df: DataFrame, vocab: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each text column by its code; values outside the vocabulary get UNKNOWN's code.

    The vocabulary size is checked first.  A small one (the usual case: codes,
    states, company names) is collected and applied as literal maps, so the
    transform adds no join or shuffle.  A larger one never reaches the driver:
    each column is coded by an equi-join with its part of the vocabulary.
    """
    size = vocab.count()
    if size > LITERAL_VOCABULARY_LIMIT:
        return _apply_vocabularies_by_join(df, vocab, cols)
    rows = vocab.collect()
    maps: dict[str, dict[str, int]] = {c: {} for c in cols}
    for r in rows:
        maps.setdefault(r["column"], {})[r["value"]] = r["code"]
    exprs = {}
    for c in cols:
        m = maps.get(c, {})
        lit_map = F.create_map(*[x for kv in m.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]) if m else None
        unk = m.get(UNKNOWN_TEXT, 0)
        val = F.coalesce(F.col(c), F.lit(MISSING_TEXT))
        code = F.coalesce(F.try_element_at(lit_map, val), F.lit(unk)) if lit_map is not None else F.lit(unk)
        exprs[c] = code.cast("int")
    return df.withColumns(exprs) if exprs else df


def _apply_vocabularies_by_join(df: DataFrame, vocab: DataFrame, cols: Sequence[str]) -> DataFrame:
    unknown = vocab.where(F.col("value") == UNKNOWN_TEXT).select("column", F.col("code").alias("_unk"))
    out = df
    for c in cols:
        part = vocab.where(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        unk = unknown.where(F.col("column") == c).select(F.col("_unk").alias(f"_u_{c}"))
        out = (out.withColumn(f"_v_{c}", F.coalesce(F.col(c), F.lit(MISSING_TEXT)))
               .join(part, on=f"_v_{c}", how="left")
               .crossJoin(F.broadcast(unk))
               .withColumn(c, F.coalesce(F.col(f"_c_{c}"), F.col(f"_u_{c}")).cast("int"))
               .drop(f"_v_{c}", f"_c_{c}", f"_u_{c}"))
    return out


def label_encode(train: DataFrame, df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    cols = list(cols or string_columns(df))
    return apply_vocabularies(df, fit_vocabularies(train, cols), cols)


def fit_medians(train: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """Exact interpolated train median per column, 0.0 when train has no value."""
    return column_medians(train, list(cols))


def apply_medians(df: DataFrame, medians: dict[str, float], as_double: bool = True) -> DataFrame:
    exprs = {}
    for c, m in medians.items():
        if c not in df.columns:
            continue
        v = F.col(c).cast("double") if as_double else F.col(c)
        exprs[c] = F.coalesce(v, F.lit(float(m)))
    return df.withColumns(exprs) if exprs else df


def median_impute(train: DataFrame, df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    cols = list(cols or numeric_columns(df))
    return apply_medians(df, fit_medians(train, cols))


def normal_only(df: DataFrame) -> DataFrame:
    """Training loans labelled normal: the rows every detector fits on."""
    return df.where((F.col("split") == "train") & (F.col("target") == 0))


def drop_features(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove the named columns; absent names are ignored."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present)


def align_features(df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Fitted column order: absent columns become 0.0, extra columns are removed."""
    cols = [F.col(k) for k in keep]
    for n in names:
        cols.append(F.col(n).cast("double").alias(n) if n in df.columns else F.lit(0.0).alias(n))
    return df.select(*cols)
