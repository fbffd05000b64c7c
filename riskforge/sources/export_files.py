"""Headed CSV export files, stored one text line per row, read into typed transactions.

Each file names its own columns in line 1, and files differ in column
order and set. Lines are split with RFC-4180 quoting (a quoted field may
hold commas and doubled quotes), mapped to columns by header name, checked,
and typed. Every data line lands in exactly one of two outputs: the
accepted transactions or the quarantine with the first failing check.

The header of each file is joined to its lines by file name. The header
table has one row per file; it is broadcast when its row count is within
``MAX_BROADCAST_FILES``, so the lines are never shuffled and a file holding
a large share of all lines costs no more than any other. Beyond that bound
the join shuffles, and adaptive execution splits any oversized file
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskforge.functions.timestamps import parse_event_time

# A field with the comma before it: commas count only outside quotes. Possessive loops read every character once and keep
# the matcher's stack flat, however many quotes a line holds.
CSV_FIELD = r',((?:[^",]++|"[^"]*+")*+)'
# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
# An export time: date, 'T' or one space, time, optional 'Z'; UTC either way.
EXPORT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z?\z"

OUTPUT_COLUMNS = [
    "TransactionId",
    "CustomerId",
    "TransactionStartTime",
    "Amount",
    "Value",
    "ProductCategory",
    "ChannelId",
    "FraudResult",
]

# Largest number of files whose headers are broadcast (a header row is a few hundred bytes).
MAX_BROADCAST_FILES = 200_000

# Checks in the order they are applied; the first failing one is the reason.
REASONS = ["field_count", "bad_amount", "bad_value", "bad_fraud_flag", "bad_time"]


def split_csv_line(line: Column) -> Column:
    """Fields of one CSV line, unquoted; empty fields become NULL. A line with an open quote has no fields."""

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
        value = F.when(quoted, inner).otherwise(f)
        return F.when(value != "", value)

    fields = F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), F.lit(1)), unquote)
    return F.when(F.length(F.translate(line, '"', "")) % 2 == F.length(line) % 2, fields)


def _field(fields: Column, header: Column, name: str) -> Column:
    return F.get(fields, (F.array_position(header, F.lit(name)) - 1).cast("int"))


def classify_export_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its mapped text fields and ``reason`` (NULL when valid).

    Input columns: file_name, line_no, line. A trailing carriage return is
    dropped; line 1 is the header; blank lines and lines starting with '#'
    are skipped and reported nowhere.
    """
    text = lines.select("file_name", "line_no", F.regexp_replace("line", r"\r\z", "").alias("line"))
    headers = text.where(F.col("line_no") == 1).select(
        "file_name", F.transform(split_csv_line(F.col("line")), lambda h: F.coalesce(h, F.lit(""))).alias("_header")
    )
    data = text.where((F.col("line_no") > 1) & (F.col("line") != "") & ~F.col("line").startswith("#"))
    files = lines.where(F.col("line_no") == 1).count()
    header_side = F.broadcast(headers) if files <= MAX_BROADCAST_FILES else headers
    joined = data.join(header_side, "file_name", "left").withColumn("_fields", split_csv_line(F.col("line")))

    raw = {c: _field(F.col("_fields"), F.col("_header"), c) for c in OUTPUT_COLUMNS}
    checks = {
        "field_count": F.col("_header").isNull() | F.col("_fields").isNull() | (F.size("_fields") != F.size("_header")),
        "bad_amount": raw["Amount"].isNotNull() & ~raw["Amount"].rlike(DECIMAL_PATTERN),
        "bad_value": raw["Value"].isNotNull() & ~raw["Value"].rlike(DECIMAL_PATTERN),
        "bad_fraud_flag": raw["FraudResult"].isNotNull() & ~raw["FraudResult"].isin("0", "1"),
        "bad_time": raw["TransactionStartTime"].isNotNull()
        & (
            ~raw["TransactionStartTime"].rlike(EXPORT_TIME_PATTERN)
            | parse_event_time(raw["TransactionStartTime"]).isNull()
        ),
    }
    reason = F.lit(None).cast("string")
    for name in reversed(REASONS):
        reason = F.when(checks[name], F.lit(name)).otherwise(reason)
    return joined.select(
        "file_name", "line_no", "line", *[v.alias(f"_raw_{c}") for c, v in raw.items()], reason.alias("reason")
    )


def accepted_transactions(classified: DataFrame) -> DataFrame:
    """Valid lines as typed transactions; text kept verbatim."""
    r = {c: F.col(f"_raw_{c}") for c in OUTPUT_COLUMNS}
    return classified.where(F.col("reason").isNull()).select(
        "file_name",
        "line_no",
        r["TransactionId"].alias("TransactionId"),
        r["CustomerId"].alias("CustomerId"),
        parse_event_time(r["TransactionStartTime"]).alias("TransactionStartTime"),
        r["Amount"].cast("double").alias("Amount"),
        r["Value"].cast("double").alias("Value"),
        r["ProductCategory"].alias("ProductCategory"),
        r["ChannelId"].alias("ChannelId"),
        r["FraudResult"].cast("int").alias("FraudResult"),
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Invalid lines with the first failing check."""
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
