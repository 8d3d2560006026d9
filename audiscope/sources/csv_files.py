"""Reader and writer of comment CSV files (plain or gzip) with Spark's CSV source.

Fields are comma-separated with a header; quoted fields may hold commas and
line feeds, and a doubled quote inside is one quote.  An empty unquoted field
reads as null and a quoted empty field ("") as the empty string.  Without a
schema the column types are inferred, which costs an extra pass over the
files; give one for large inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

EXPORT_SCHEMA = "creator_name string, userid bigint, comment string"

# Spark's CSV source maps both empty forms to its null value, so quoted empty
# fields are read as this marker first and turned into "" afterwards.
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"


def read_comment_csv(spark: SparkSession, path: str, schema: str | None = EXPORT_SCHEMA,
                     multi_line: bool = True) -> DataFrame:
    """Comment rows from CSV files under ``path``; ``schema=None`` infers the types."""
    reader = (spark.read.option("header", True).option("multiLine", multi_line)
              .option("escape", '"').option("quote", '"').option("emptyValue", _EMPTY_MARK))
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.select(*[
        F.when(F.col(f"`{f.name}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def write_comment_csv(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write comment rows as CSV files with a header, keeping edge spaces."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"').option("quote", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("compression", compression).csv(path))
