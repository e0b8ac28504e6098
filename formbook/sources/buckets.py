"""Bucketed tables, which avoid shuffling stored rows in joins and aggregations on the bucket column.

Spark reads bucketing metadata only from its catalog. Directories are registered as external tables on demand, so this
works with any session and catalog, including an in-memory catalog.
"""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, lit, pmod

from formbook.operators.columns import quoted, select_by_name
from formbook.sources.schemas import to_ddl


def _sql_string_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class BucketSpec:
    """A table layout partitioned by ``partition`` and hashed on ``column`` into ``count`` buckets.

    Each bucket is read by one task, so ``count`` should be at least the number of cores available to the jobs.
    """

    column: str
    count: int
    partition: str = "season"

    def _register(
        self,
        spark: SparkSession,
        table: str,
        path: str,
        columns: Mapping,
        options: Mapping,
    ) -> None:
        options_sql = ", ".join(
            f"{_sql_string_literal(name)} {_sql_string_literal(value)}"
            for name, value in {"path": path, **options}.items()
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table} ({to_ddl(columns)}) USING parquet OPTIONS ({options_sql})
            PARTITIONED BY ({self.partition}) CLUSTERED BY ({quoted(self.column)}) INTO {self.count} BUCKETS"""
        )

    def scan(
        self, spark: SparkSession, path: str, columns: Mapping[str, str]
    ) -> DataFrame:
        """Read the table at an absolute path. ``columns`` must include the bucket and partition columns."""
        table = f"formbook_{hashlib.sha256(repr((self, path, columns)).encode()).hexdigest()[:32]}"
        self._register(spark, table, path, columns, {})
        spark.catalog.recoverPartitions(table)
        return spark.table(table)

    def write(
        self,
        df: DataFrame,
        path: str,
        sort_by: Sequence[str],
        mode: str,
        options: Mapping,
        repartition: bool = True,
    ) -> None:
        """Write one file per bucket and partition, sorted by ``sort_by``. Without ``repartition``, each task does so."""
        spark = df.sparkSession
        table = f"formbook_{uuid4().hex}"
        self._register(spark, table, path, dict(df.dtypes), options)
        try:
            bucket_id = pmod(F.hash(quoted(self.column)), lit(self.count))
            output_df = select_by_name(df, spark.table(table).columns)
            if repartition:
                output_df = output_df.repartition(self.count, quoted(self.column))
            sorted_df = output_df.sortWithinPartitions(
                self.partition, bucket_id, *map(asc_nulls_last, sort_by)
            )
            sorted_df.write.mode(mode).insertInto(table)
        finally:
            spark.sql(f"DROP TABLE {table}")
