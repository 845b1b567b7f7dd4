"""Write job outputs as named tables in one directory. A rerun overwrites each table."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lateboard.workspace import run_concurrently, get_checkpoint_dir

log = logging.getLogger(__name__)

# Roughly a spreadsheet's row limit. Larger CSV tables are gzipped, since plain text is far larger than the input.
PLAIN_CSV_ROWS = 1_000_000

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(df: DataFrame, path: str, n_rows: int = 0) -> None:
    """Overwrite ``path`` with CSV files that have a header and preserve strings exactly, gzipped if ``n_rows`` is large."""
    writer = df.write.mode("overwrite").options(
        **_CSV_OPTIONS, **(_FAST_GZIP_OPTIONS if n_rows > PLAIN_CSV_ROWS else {})
    )
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by :func:`write_csv`."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    # Use a nullValue that matches no data, so an unquoted empty field is null and "" stays an empty string.
    return reader.csv(path, multiLine=True, nullValue=uuid.uuid4().hex)


@dataclass(frozen=True)
class OutputDirectory:
    """A job's output directory. Only the tables that the job writes are overwritten."""

    spark: SparkSession
    root: str

    @classmethod
    def open(
        cls, spark: SparkSession, out_dir: str | None, job: str
    ) -> OutputDirectory:
        """Open ``out_dir``, defaulting to a new directory under the cluster's shared checkpoint directory."""
        root = out_dir or f"{get_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"
        log.info("%s writes to %s", job, root)
        return cls(spark, root.rstrip("/"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def child(self, name: str) -> OutputDirectory:
        return OutputDirectory(self.spark, self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite several Parquet tables concurrently and read them back."""
        writes = {name: partial(self.write, name, df) for name, df in tables.items()}
        return run_concurrently(self.spark, writes)

    def write_csv(self, name: str, df: DataFrame, n_rows: int = 0) -> DataFrame:
        """Overwrite a CSV table and read it back. ``n_rows`` is the estimated row count."""
        write_csv(df, self.path(name), n_rows)
        return read_csv(self.spark, self.path(name), df.schema)
