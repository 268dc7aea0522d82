"""CSV reading and writing with a header row.

Reading takes an explicit schema (inference costs an extra pass over the
data and guesses differently per file); missing-value markers such as
``NA`` are turned into NULL before values are cast, so a numeric column
with markers stays numeric.  Writing produces a folder of part files, each
with the header, text with commas or quotes double-quoted, NULL as an empty
field; existing output is replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    sep: str = ",",
    nrows: int | None = None,
    null_values: Sequence[str] = (),
) -> DataFrame:
    reader = spark.read.option("header", True).option("sep", sep).option("escape", '"')
    if null_values:
        if schema is None:
            raise ValueError("null_values needs an explicit schema")
        st = schema if isinstance(schema, T.StructType) else spark.createDataFrame([], schema).schema
        raw = reader.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in st.fields])).csv(path)
        df = raw.select(
            *[
                F.when(F.col(f.name).isin(*null_values), F.lit(None))
                .otherwise(F.col(f.name))
                .cast(f.dataType)
                .alias(f.name)
                for f in st.fields
            ]
        )
    elif schema is not None:
        df = reader.schema(schema).csv(path)
    else:
        df = reader.option("inferSchema", True).csv(path)
    return df.limit(nrows) if nrows is not None else df


def write_csv(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
