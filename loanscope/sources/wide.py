"""Wide loan tables: one row per loan, one column per month and measure.

Some loan tapes arrive wide: origination fields plus monthly measures spread
over columns named ``<month>_<Measure>`` (``0_CurrentActualUPB``,
``1_CurrentActualUPB``, ...).  A column is monthly when the text before its
first underscore is all digits; the rest of the name is the measure.  This
module reads such files (one per split) under one declared key and label, and
turns the monthly columns into the per-loan panel the feature operators use:
one ``array<double>`` per measure, in numeric month order, NULL where a month
column is missing or empty.  Column roles come from the schema alone, so no
job runs to classify them, and the conversion is a single projection (no
shuffle).
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanscope.functions.columns import nans_to_nulls
from loanscope.sources.ingest import Ingested
from loanscope.sources.tables import ORIGINATION_SCHEMA

_MONTHLY = re.compile(r"^(\d+)_(.+)$")
KEY_CANDIDATES = ("Id", "index")


def monthly_columns(columns: list[str]) -> dict[str, dict[int, str]]:
    """``measure -> {month: column}`` for every column named ``<digits>_<measure>``."""
    out: dict[str, dict[int, str]] = {}
    for c in columns:
        m = _MONTHLY.match(c)
        if m:
            out.setdefault(m.group(2), {})[int(m.group(1))] = c
    return out


def static_columns(columns: list[str], exclude: tuple[str, ...] = ("loan_id", "split", "target")) -> list[str]:
    """Columns that are neither monthly nor key, split or label."""
    return [c for c in columns if not _MONTHLY.match(c) and c not in exclude]


def declared_schema(columns: list[str]) -> T.StructType:
    """Types by column name: the key is a whole number, months and numeric origination columns are doubles, the rest is text.

    Whole numbers are read as doubles because tapes with gaps often carry them as ``720.0``.
    """
    text = {f.name for f in ORIGINATION_SCHEMA if isinstance(f.dataType, T.StringType)}
    known = {f.name for f in ORIGINATION_SCHEMA}

    def column_type(name: str) -> T.DataType:
        if name in KEY_CANDIDATES:
            return T.LongType()
        return T.DoubleType() if _MONTHLY.match(name) or name == "target" or name in known - text else T.StringType()

    return T.StructType([T.StructField(c, column_type(c)) for c in columns])


def ingest_wide_loans(spark: SparkSession, paths: Mapping[str, str], fmt: str = "csv") -> Ingested:
    """All splits as one table, and the broken lines with their reason.

    Published: ``loan_id``, ``split``, nullable ``target`` and every other column.
    The key is ``Id`` when a file has it, otherwise ``index``.  Files without a
    label (the test split) get a NULL ``target``.  Schemas are unioned by name.
    Quarantined: ``split, line, quarantine_reason`` for lines with text in a
    column of numbers, with too few or too many values, without a key or with a
    label other than 0 and 1 (``line`` is NULL for formats other than CSV).
    Every CSV file of a split has the same header; a file with another one stops the job.
    """
    published, quarantined = [], []
    for split, path in paths.items():
        df = _read_csv(spark, path) if fmt == "csv" else spark.read.format(fmt).load(path).selectExpr("*", "string(null) AS _line", "string(null) AS _why")
        key = next((k for k in KEY_CANDIDATES if k in df.columns), None)
        if key is None:
            raise ValueError(f"{path}: no key column (expected one of {KEY_CANDIDATES})")
        df = df.withColumnRenamed(key, "loan_id").withColumn("loan_id", F.col("loan_id").cast("long"))
        label = F.col("target").cast("double") if "target" in df.columns else F.lit(None).cast("double")
        reason = (F.when(F.col("_why").isNotNull(), F.col("_why"))
                  .when(F.col("loan_id").isNull(), "no key")
                  .when(label.isNotNull() & ~label.isin(0.0, 1.0), "target not null, 0 or 1"))
        df = df.withColumns({"quarantine_reason": reason, "target": label.cast("int"), "split": F.lit(split)})
        quarantined.append(df.where(F.col("quarantine_reason").isNotNull()).select("split", F.col("_line").alias("line"), "quarantine_reason"))
        published.append(df.where(F.col("quarantine_reason").isNull()).drop("_line", "_why", "quarantine_reason"))
    out = nans_to_nulls(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), published))
    rest = [c for c in out.columns if c not in ("loan_id", "split", "target")]
    return Ingested(out.select("loan_id", "split", "target", *rest), reduce(DataFrame.unionByName, quarantined))


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """The typed columns, ``_line`` and ``_why``, which is NULL unless the line is broken.

    Values are read as text and cast here, so that ``_why`` looks at every column, whichever are used later.
    """
    header = spark.read.option("header", True).csv(path).columns
    text = T.StructType([T.StructField(c, T.StringType()) for c in [*header, "_line"]])
    rows = (spark.read.schema(text).option("header", True).option("enforceSchema", False)
            .option("columnNameOfCorruptRecord", "_line").csv(path))
    typed = {f.name: F.col(f"`{f.name}`").try_cast(f.dataType) for f in declared_schema(header)}
    misfits = F.concat_ws(", ", *(F.when(F.col(f"`{c}`").isNotNull() & value.isNull(), F.lit(c)) for c, value in typed.items()))
    why = F.when(F.col("_line").isNotNull(), "wrong number of values").when(misfits != "", F.concat(F.lit("no number: "), misfits))
    line = F.coalesce("_line", F.to_csv(F.struct(*(F.col(f"`{c}`") for c in header))))
    return rows.select(*(value.alias(c) for c, value in typed.items()), line.alias("_line"), why.alias("_why"))


def read_wide_loans(spark: SparkSession, paths: Mapping[str, str], fmt: str = "csv") -> DataFrame:
    """The published rows of ``ingest_wide_loans``."""
    return ingest_wide_loans(spark, paths, fmt).published


def panel_from_wide(df: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """``loan_id, T, n_reported`` and one month-ordered ``array<double>`` per measure.

    T is one more than the largest month column of any measure; a month with
    no column for a measure reads as NULL, as does an empty cell.
    ``n_reported`` counts months where any measure is present.
    """
    groups = monthly_columns(df.columns)
    if measures is not None:
        groups = {m: groups.get(m, {}) for m in measures}
    if not groups or not any(groups.values()):
        raise ValueError("no monthly columns named <month>_<measure>")
    t = 1 + max(max(g) for g in groups.values() if g)
    arrays = {}
    for measure, cols in groups.items():
        items = [F.col(cols[m]).cast("double") if m in cols else F.lit(None).cast("double") for m in range(t)]
        arrays[measure] = F.array(*items)
    any_present = [
        F.greatest(*[F.col(cols[m]).isNotNull().cast("int") for cols in groups.values() if m in cols])
        if sum(m in cols for cols in groups.values()) > 1
        else next(F.col(cols[m]).isNotNull().cast("int") for cols in groups.values() if m in cols)
        for m in range(t) if any(m in cols for cols in groups.values())
    ]
    n_reported = F.aggregate(F.array(*any_present), F.lit(0), lambda s, v: s + v)
    return df.select("loan_id", F.lit(t).cast("int").alias("T"), n_reported.cast("int").alias("n_reported"),
                     *[a.alias(m) for m, a in arrays.items()])


def wide_from_panel(panel: DataFrame, measures: list[str], months: int) -> DataFrame:
    """The inverse layout: ``loan_id`` and ``<month>_<measure>`` columns for months 0..months-1."""
    cols = [F.col("loan_id")]
    for m in range(months):
        for measure in measures:
            cols.append(F.get(F.col(measure), m).alias(f"{m}_{measure}"))
    return panel.select(*cols)
