"""Import cleaning and data-quality profiles of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmwatch.functions.dates import is_bad_date_text
from firmwatch.operators.common import typed_models, typed_subscribers
from firmwatch.sources.tables import DATE_TEXT_COLUMNS


def date_rejects_of(df: DataFrame, table: str) -> DataFrame:
    """Non-null date text that is not a valid stored date.  Columns: table_name, id, column_name, value."""
    cols = DATE_TEXT_COLUMNS[table]
    long = df.select(
        "id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("_d"),
    ).select("id", "_d.column_name", "_d.value")
    return long.where(is_bad_date_text("value")).select(F.lit(table).alias("table_name"), "id", "column_name", "value")


def date_rejects(models: DataFrame, subscribers: DataFrame) -> DataFrame:
    return date_rejects_of(models, "models").unionByName(date_rejects_of(subscribers, "subscribers"))


def ingest(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows and the reject rows of one stored table."""
    typed = typed_models(df) if table == "models" else typed_subscribers(df)
    return typed, date_rejects_of(df, table)


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column: rows, nulls, empty strings and unparseable date text.

    One aggregate pass computes every counter; the result is reshaped with
    ``stack`` on a single row.
    """
    date_cols = set(DATE_TEXT_COLUMNS.get(table, ()))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n__{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c == F.lit("")).alias(f"e__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"e__{f.name}"))
        if f.name in date_cols:
            aggs.append(F.count_if(is_bad_date_text(c)).alias(f"d__{f.name}"))
        else:
            aggs.append(F.lit(None).cast("long").alias(f"d__{f.name}"))
    one = df.agg(*aggs)
    names = [f.name for f in df.schema.fields]
    stack_args = ", ".join(f"'{n}', `n__{n}`, `e__{n}`, `d__{n}`" for n in names)
    return one.selectExpr(
        f"'{table}' as table_name",
        "_rows as rows",
        f"stack({len(names)}, {stack_args}) as (column_name, nulls, empties, invalid_dates)",
    ).select("table_name", "column_name", "rows", "nulls", "empties", "invalid_dates")


def catalog_quality_report(models: DataFrame, subscribers: DataFrame) -> DataFrame:
    return column_profile(models, "models").unionByName(column_profile(subscribers, "subscribers"))
