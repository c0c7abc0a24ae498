"""A catalog that follows the stream of fetched release pages.

Spark keeps the highest release seen of each product as keyed state and emits a
product only when that rises.  Each micro-batch with rises applies them to the
catalog's last version and publishes the next, so a micro-batch costs the same
however many came before it, and readers always find a whole catalog.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firmwatch.operators.releases import apply_updates
from firmwatch.sources.store import complete_versions, publish, read_version
from firmwatch.sources.tables import MODELS
from firmwatch.streaming.operators import release_changes_stream
from firmwatch.streaming.runner import current_result, start_update_stream

CHANGES = "id string, new_version string, new_date date, observed_at timestamp"


class CatalogStream:
    """The catalog under ``base_dir``, begun with the typed rows ``initial`` and continued after a stop."""

    def __init__(self, spark: SparkSession, initial: DataFrame, base_dir: str):
        self.spark, self.initial, self.base_dir = spark, initial, base_dir
        self.versions = complete_versions(spark, base_dir, "models")

    def catalog(self, before: str | None = None) -> DataFrame:
        """The newest version, or the newest with a name below ``before``."""
        version = max((v for v in self.versions if before is None or v < before), default=None)
        if version is None:
            return self.initial
        return read_version(self.spark, self.base_dir, "models", version).select(*MODELS.names)

    def changes(self) -> DataFrame:
        """The latest rise of each product that rose: ``id``, ``new_version``, ``new_date`` and ``observed_at``."""
        schema = self.spark.createDataFrame([], CHANGES).schema
        return current_result(self.spark, f"{self.base_dir}/changes", schema, ["id"])

    def start(self, fetch_log: DataFrame, available_now: bool = True) -> StreamingQuery:
        def apply(risen: DataFrame, batch_id: int) -> None:
            if not risen.isEmpty():
                # A repeated micro-batch starts from the same version as its first attempt.
                number = f"{batch_id:012d}"
                version = f"{number}.{uuid.uuid4().hex}"
                publish(apply_updates(self.catalog(before=number), risen), self.base_dir, "models", version)
                self.versions.append(version)

        stream = release_changes_stream(fetch_log, self.initial)
        return start_update_stream(stream, f"{self.base_dir}/changes", f"{self.base_dir}/checkpoint", available_now, apply)
