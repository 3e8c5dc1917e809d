"""Read and write CSV files with a header line and a declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.scratch import materialize
from quayside.sources.csv_lines import parse_lines
from quayside.sources.storage import literal_path

_ROWS_PER_PART = 200_000


@dataclass(frozen=True)
class CsvFormat:
    """Read settings for landed CSV files. Fields map to columns by position; the schema is never inferred.

    Attributes:
        strict: Fail the file if its header or any line doesn't match the schema.
            Otherwise, unparseable fields become null and are left to row-level validation.
        multiline: Allow quoted fields to span lines. Such files aren't splittable, so large
            deliveries should arrive as folders of multiple part files.
        null_text: The string that represents null. An unquoted empty field is always null.
    """

    strict: bool = False
    multiline: bool = False
    null_text: str = ""

    @property
    def options(self) -> dict[str, str | bool]:
        """Options for Spark's CSV reader."""
        return {
            "header": True,
            "enforceSchema": not self.strict,
            "mode": "FAILFAST" if self.strict else "PERMISSIVE",
            "multiLine": self.multiline,
            "nullValue": self.null_text,
        }

    def parse(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Parse a file or folder of part files into a scratch table, so the source is read only once.

        Parse errors surface here, before any table is modified. Strict mode raises `SchemaMismatchError`, unless
        `multiline` or `null_text` is set: these use Spark's built-in reader, which fails on the first malformed line.
        """
        if self.multiline or self.null_text:
            return materialize(self.read(spark, path, schema), dense=True)
        return parse_lines(spark, path, schema, self.strict)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a file or folder of part files with Spark's built-in CSV reader."""
        return spark.read.schema(schema).options(**self.options).csv(literal_path(path))


def write_csv(df: DataFrame, folder: str, *partition_by: str) -> None:
    """Write a DataFrame to a new folder of gzipped CSV part files with headers, preserving whitespace.

    Gzip files aren't splittable, so part files are kept small to allow parallel reads.
    """
    df.write.partitionBy(*partition_by).option("maxRecordsPerFile", _ROWS_PER_PART).csv(
        folder,
        header=True,
        compression="gzip",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
