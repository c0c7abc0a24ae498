"""Explicit schemas and scans of the service's tables.

Every table is read with its declared schema, never an inferred one.  The file's
own schema is checked first (a footer read, no data scan) so a missing or
mistyped column fails loudly instead of silently reading as nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, B, L, I, D, TS = T.StringType(), T.BooleanType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Catalog rows as stored: dates are YYYY/M/D text.
MODELS_RAW = _schema(
    ("id", S), ("model", S), ("maker", S), ("socket", S), ("link", S), ("biospage", S),
    ("heldversion", S), ("helddate", S), ("release", S),
)
# Catalog rows with typed dates.
MODELS = _schema(
    ("id", S), ("model", S), ("maker", S), ("socket", S), ("link", S), ("biospage", S),
    ("heldversion", S), ("helddate", D), ("release", D),
)
SUBSCRIBERS_RAW = _schema(
    ("id", S), ("email", S), ("mobo", S), ("givenversion", S), ("givendate", S), ("lastcontacted", S),
    ("verified", B), ("signupdate", S), ("donator", B),
)
SUBSCRIBERS = _schema(
    ("id", S), ("email", S), ("mobo", S), ("givenversion", S), ("givendate", D), ("lastcontacted", D),
    ("verified", B), ("signupdate", D), ("donator", B),
)
CATALOG_PAGES = _schema(("page_id", L), ("url", S), ("fetched_at", TS), ("html", S))
FETCH_LOG = _schema(
    ("fetch_id", L), ("url", S), ("run_date", D), ("pass_no", I), ("attempt", I), ("ts", TS), ("html", S), ("error", S),
)
REQUESTS = _schema(
    ("request_id", L), ("ts", TS), ("ip", S), ("action", S), ("email", S), ("selected_mobo", S),
    ("honeypot", S), ("token", S),
)
DELIVERIES = _schema(("message_id", S), ("user_id", S), ("ts", TS), ("kind", S), ("ok", B), ("error", S))
STATS_HISTORY = _schema(
    ("entry_id", L), ("snapshot_date", D), ("mobo", S), ("socket", S), ("maker", S), ("count", L), ("signups", L),
)
ADMIN_COMMANDS = _schema(("command_id", L), ("ts", TS), ("command", S), ("target", S))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "models": MODELS_RAW,
    "catalog_snapshot": MODELS_RAW,
    "subscribers": SUBSCRIBERS_RAW,
    "catalog_pages": CATALOG_PAGES,
    "fetch_log": FETCH_LOG,
    "requests": REQUESTS,
    "deliveries": DELIVERIES,
    "stats_history": STATS_HISTORY,
    "admin_commands": ADMIN_COMMANDS,
}

# Columns that hold YYYY/M/D text in the stored tables.
DATE_TEXT_COLUMNS: dict[str, tuple[str, ...]] = {
    "models": ("helddate", "release"),
    "subscribers": ("givendate", "lastcontacted", "signupdate"),
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, expected: T.StructType, name: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"column {field.name} is {have[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(
    spark: SparkSession, root: str, name: str, schema: T.StructType | None = None, path: str | None = None
) -> DataFrame:
    """Scan ``<root>/<name>.parquet``, or ``path``, with its declared schema after checking the file's schema."""
    schema = schema or RAW_SCHEMAS[name]
    path = path or table_path(root, name)
    check_schema(spark.read.parquet(path).schema, schema, name)
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy access to the stored tables under one root folder.

    ``published`` names the folders of tables that an earlier run published, to
    be read instead (see ``store.version_path``).
    """

    def __init__(self, spark: SparkSession, root: str, published: dict[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.published = published or {}
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, path=self.published.get(name))
        return self._cache[name]


def with_file_order(scan: DataFrame, name: str = "file_order") -> DataFrame:
    """Add the rows' order in storage: (file path, row index within the file).

    Must be applied directly to a file scan; it reads Spark's hidden ``_metadata``
    column, so the order is exact and independent of how splits are scheduled.
    """
    from pyspark.sql import functions as F

    return scan.withColumn(name, F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a table of the service's relational database with its declared schema.

    The declared column types are passed as ``customSchema`` so nothing is
    inferred; a missing or mistyped column fails the same way as for Parquet.
    Reads are split by nothing here; pass ``partitionColumn``/``lowerBound``/
    ``upperBound``/``numPartitions`` in ``properties`` for large tables.
    """
    schema = RAW_SCHEMAS[name]
    custom = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name).option("customSchema", custom)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    check_schema(df.schema, schema, name)
    return df.select(*schema.names)
