"""Reference SQL (DuckDB dialect) for request validation, rejects and alignment."""

from __future__ import annotations

from riskforge.operators.requests import OPTIONAL_INTEGERS, REQUEST_FIELDS, REQUIRED_NUMBERS
from riskforge.plans.customers_sql import FEATURES


NUMBER_TEXT = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*"


def _typ(f: str) -> str:
    return f"try(json_type(body, '$.{f}'))"


def _num(f: str) -> str:
    return f"try_cast(try(json_extract_string(body, '$.{f}')) AS DOUBLE)"


def _usable(f: str) -> str:
    text = f"regexp_full_match(try(json_extract_string(body, '$.{f}')), '{NUMBER_TEXT}')"
    kinds = f"({_typ(f)} IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') OR ({_typ(f)} = 'VARCHAR' AND {text}))"
    ok = f"coalesce({kinds} AND NOT isnan({_num(f)}) AND NOT isinf({_num(f)}), false)"
    if f in OPTIONAL_INTEGERS:
        ok = f"({ok} AND abs({_num(f)}) < 9223372036854775808 AND {_num(f)} = floor({_num(f)}))"
    return ok


def _error(f: str) -> str:
    missing = f"{_typ(f)} IS NULL" if f in REQUIRED_NUMBERS else "false"
    return f"(({missing}) OR ({_typ(f)} IS NOT NULL AND NOT {_usable(f)}))"


def _value(f: str) -> str:
    if f in OPTIONAL_INTEGERS:
        return f"coalesce(TRY_CAST({_num(f)} AS BIGINT), 0)"
    return f"coalesce({_num(f)}, 0.0)"


_CHECKED = f"""checked AS (
  SELECT request_id, coalesce(try(json_type(body)) = 'OBJECT', false) AS is_object,
         {", ".join(f"{_value(f)} AS {f}" for f in REQUEST_FIELDS)},
         list_sort(list_filter([{", ".join(f"CASE WHEN {_error(f)} THEN '{f}' END" for f in REQUEST_FIELDS)}],
                               lambda x: x IS NOT NULL)) AS field_errors
  FROM score_requests)"""

VALIDATE_REQUESTS_SQL = f"""WITH {_CHECKED}
SELECT DISTINCT request_id, {", ".join(REQUEST_FIELDS)}
FROM checked WHERE is_object AND len(field_errors) = 0"""

REQUEST_REJECTS_SQL = f"""WITH {_CHECKED}
SELECT DISTINCT request_id, CASE WHEN is_object THEN field_errors ELSE ['_body'] END AS errors
FROM checked WHERE NOT is_object OR len(field_errors) > 0"""

ALIGN_FEATURES_SQL = f"""WITH {_CHECKED}
SELECT DISTINCT request_id,
       [{", ".join(f"CAST({f} AS DOUBLE)" if f in REQUEST_FIELDS else "0.0" for f in FEATURES)}] AS features
FROM checked WHERE is_object AND len(field_errors) = 0"""
