"""Typed transfer rows from raw CSV export lines, with a quarantine.

The input is a table of text lines ``(file_name, line_no, line)``, one row
per line of each exported CSV file.  Every rule is a per-line column
expression, so parsing is a narrow map over the lines with no shuffle:

* a byte-order mark is removed from each file's line 1 and a trailing
  carriage return from every line;
* blank lines and header lines (line 1 and any repeat) are skipped;
* fields are split at commas outside double quotes; quoted text loses
  its quotes and a doubled quote inside becomes one; spaces around fields
  are trimmed; a line with a quote that is never closed is not valid;
* a line is valid when it has exactly 11 fields, every numeric field is
  empty or a plain decimal number, and the integer fields hold whole
  numbers in range; empty fields become NULL.

Every other line is quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkeda.functions.expr import PLAIN_NUMBER

# The export's header line and its 11 fields, in file order.
LEDGER_FIELDS = [
    "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
    "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud",
]
HEADER = ",".join(LEDGER_FIELDS)

_TEXT = {"type", "nameOrig", "nameDest"}
_WHOLE = {"step": "bigint", "isFraud": "tinyint", "isFlaggedFraud": "tinyint"}

# One CSV field after a comma (the line is given one in front): quoted runs
# (quotes doubled inside) and plain characters in any order.  Possessive quantifiers match whole runs of
# ordinary characters at once, so a field thousands of characters long does
# not deepen the regex engine's recursion.
_FIELD = r',((?:"(?:[^"]++|"")*+"|[^",]++)*+)'
_QUOTED = r'"((?:[^"]++|"")*+)"'


def _unquote(f: Column) -> Column:
    return F.trim(F.replace(F.regexp_replace(f, _QUOTED, "$1"), F.lit('""'), F.lit('"')))


def _normalized(line: Column, line_no: Column) -> Column:
    no_bom = F.when(line_no == 1, F.regexp_replace(line, "^\ufeff", "")).otherwise(line)
    return F.regexp_replace(no_bom, "\r$", "")


def classify_lines(lines: DataFrame) -> DataFrame:
    """All lines with ``status`` (valid, skipped, bad), ``reason`` and the
    typed fields (NULL unless valid)."""
    text = _normalized(F.col("line"), F.col("line_no"))
    staged = lines.withColumn("_text", text)
    fields = F.regexp_extract_all(F.concat(F.lit(","), "_text"), F.lit(_FIELD), 1)
    staged = staged.withColumn("_raw", fields).withColumn("_f", F.transform("_raw", _unquote))
    # What no field covers follows a quote that is never closed.
    closed = F.array_join("_raw", ",") == F.col("_text")
    n = F.size("_f")
    values = {name: F.when(F.col("_f")[i] != "", F.col("_f")[i]) for i, name in enumerate(LEDGER_FIELDS)}

    numeric_ok = F.lit(True)
    whole_ok = F.lit(True)
    typed = {}
    for name in LEDGER_FIELDS:
        v = values[name]
        if name in _TEXT:
            typed[name] = v
            continue
        is_num = v.isNull() | v.rlike(PLAIN_NUMBER)
        numeric_ok = numeric_ok & is_num
        d = v.try_cast("double")
        if name in _WHOLE:
            whole = v.isNull() | ((d == F.floor(d)) & F.floor(d).try_cast(_WHOLE[name]).isNotNull())
            whole_ok = whole_ok & whole
            # Plain digits are cast as they are: a double would round large ones.
            typed[name] = F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast(_WHOLE[name])).otherwise(d.try_cast(_WHOLE[name]))
        else:
            typed[name] = d

    blank = F.trim(F.col("_text")) == ""
    header = F.col("_text") == HEADER
    status = (
        F.when(blank | header, "skipped")
        .when(~closed, "bad")
        .when(n != len(LEDGER_FIELDS), "bad")
        .when(~numeric_ok, "bad")
        .when(~whole_ok, "bad")
        .otherwise("valid")
    )
    reason = (
        F.when(blank, "blank")
        .when(header, "header")
        .when(~closed, "a quote is not closed")
        .when(n != len(LEDGER_FIELDS), F.format_string("expected 11 fields, found %d", n))
        .when(~numeric_ok, "field is not a plain number")
        .when(~whole_ok, "integer field is not a whole number in range")
    )
    valid = status == "valid"
    return staged.select(
        "file_name",
        "line_no",
        "line",
        status.alias("status"),
        reason.alias("reason"),
        *[F.when(valid, typed[name]).alias(name) for name in LEDGER_FIELDS],
    )


def parsed_rows(classified: DataFrame) -> DataFrame:
    """One typed row per valid line."""
    return classified.where(F.col("status") == "valid").select("file_name", "line_no", *LEDGER_FIELDS)


def quarantine(classified: DataFrame) -> DataFrame:
    """Lines that do not parse, with file, line number, text and reason."""
    return classified.where(F.col("status") == "bad").select("file_name", "line_no", "line", "reason")


def file_counts(classified: DataFrame) -> DataFrame:
    """Valid, skipped and bad lines per file."""
    s = F.col("status")
    return classified.groupBy("file_name").agg(
        F.count(F.when(s == "valid", 1)).alias("valid"),
        F.count(F.when(s == "skipped", 1)).alias("skipped"),
        F.count(F.when(s == "bad", 1)).alias("bad"),
    )


def ingest(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Parse lines; with ``out_dir``, write ``rows``, ``quarantine`` and
    ``file_counts`` there (replacing earlier output, so a rerun on the same
    files gives the same tables) and return the written rows."""
    classified = classify_lines(lines)
    if out_dir is None:
        return parsed_rows(classified)
    spark = lines.sparkSession
    # Parse once: the classified lines are written, then split from the copy.
    classified.write.mode("overwrite").parquet(f"{out_dir}/classified")
    stored = spark.read.parquet(f"{out_dir}/classified")
    parsed_rows(stored).write.mode("overwrite").parquet(f"{out_dir}/rows")
    quarantine(stored).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    file_counts(stored).write.mode("overwrite").parquet(f"{out_dir}/file_counts")
    return spark.read.parquet(f"{out_dir}/rows")
