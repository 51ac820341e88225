"""Parse uploaded CSV logs, each using its own header.

Uploads have ``upload_id`` and ``body``. Spark's CSV reader would apply one header to all logs and
lose their row order, so bodies are split with column expressions, without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.csv_lines import split_fields, unquote
from gaugeflow.operators.columns import evaluate_once
from gaugeflow.operators.frames import parse_frames

# Each entry is (header name without spaces, output column name, status if the column is missing).
# The checks apply in this order.
REQUIRED_COLUMNS = (
    ("ID", "can_id", "no_id"),
    ("data", "can_data", "no_data"),
    ("Recvtime", "recv_time", "no_time"),
)

# Lines end in LF or CRLF. A leading byte order mark and empty or space-only lines are ignored.
_FIRST_LINE_PATTERN = r"^\x{FEFF}?+(?: *+\r?\n)*+(?! *+\z)((?:[^\r\n]++|\r(?!\n))*+)"
_STRIP_BOM_EXPR = "if(startswith(body, string(X'EFBBBF')), substr(body, 2), body)"
_LINES_EXPR = rf"filter(split({_STRIP_BOM_EXPR}, '\r?\n'), line -> trim(line) <> '')"
_NO_ROW_LIMIT = 2**31 - 2


def _parse_header_names() -> Column:
    header = F.nullif(F.regexp_extract("body", _FIRST_LINE_PATTERN, 1), F.lit(""))
    return F.transform(split_fields(header), unquote)


def explode_header_columns(uploads: DataFrame) -> DataFrame:
    """Return one row per header field with its raw name, stripped name and first-occurrence flag."""
    first_index_expr = "min(column_no) OVER (PARTITION BY upload_id, stripped_name)"
    return (
        uploads.select(
            "upload_id",
            F.posexplode(_parse_header_names()).alias("column_no", "raw_name"),
        )
        .selectExpr("*", "replace(raw_name, ' ') AS stripped_name")
        .selectExpr("*", f"column_no = {first_index_expr} AS is_first")
    )


def validate_headers(uploads: DataFrame) -> DataFrame:
    """Add ``header_status`` (``ok`` or the first missing column's status) and the index of each
    required column, such as ``can_id_at``."""
    names = F.transform(_parse_header_names(), lambda name: F.replace(name, F.lit(" ")))
    index_exprs = [
        f"int(nullif(array_position(names, '{name}'), 0) - 1) AS {column}_at"
        for name, column, _ in REQUIRED_COLUMNS
    ]
    checks = [
        f"WHEN {column}_at IS NULL THEN '{status}'"
        for _, column, status in REQUIRED_COLUMNS
    ]
    return (
        evaluate_once(uploads, names=names)
        .selectExpr("* EXCEPT (names)", *index_exprs)
        .selectExpr("*", f"CASE {' '.join(checks)} ELSE 'ok' END AS header_status")
    )


def parse_upload_rows(validated: DataFrame, max_rows: int = _NO_ROW_LIMIT) -> DataFrame:
    """Return ``upload_id, row_no, recv_time, can_id, can_data`` for logs with a valid header.

    ``validated`` comes from :func:`validate_headers`. Missing and empty fields are null.
    """
    lines = validated.filter("header_status = 'ok'").selectExpr(
        "* EXCEPT (body)",
        f"posexplode(slice({_LINES_EXPR}, 2, {max_rows})) AS (row_no, line)",
    )
    return _with_fields(lines).selectExpr(
        "upload_id", "bigint(row_no) AS row_no", "recv_time", "can_id", "can_data"
    )


def parse_rows_with_header_status(uploads: DataFrame, max_rows: int) -> DataFrame:
    """Parse rows like :func:`parse_upload_rows` and add ``header_status``, in a single scan.

    A log that yields no rows gets a placeholder row whose ``row_no`` and fields are null.
    """
    rows_expr = f"if(header_status = 'ok', slice({_LINES_EXPR}, 2, {max_rows}), NULL)"
    lines = validate_headers(uploads.select("upload_id", "body")).selectExpr(
        "* EXCEPT (body)", f"posexplode_outer({rows_expr}) AS (row_no, line)"
    )
    return _with_fields(lines).selectExpr(
        "upload_id",
        "bigint(row_no) AS row_no",
        "recv_time",
        "can_id",
        "can_data",
        "header_status",
    )


def count_rows(validated: DataFrame) -> DataFrame:
    """Return ``upload_id, status, n_rows, n_malformed``; the last is null for an invalid header."""
    lines = validated.selectExpr(
        "* EXCEPT (body)",
        f"explode_outer(slice({_LINES_EXPR}, 2, {_NO_ROW_LIMIT})) AS line",
    )
    return (
        parse_frames(_with_fields(lines))
        .groupBy("upload_id", "header_status")
        .agg(
            F.expr("count(line) AS n_rows"),
            F.expr("count_if(status = 'ok') AS n_well_formed"),
        )
        .selectExpr(
            "upload_id",
            "header_status AS status",
            "n_rows",
            "if(header_status = 'ok', n_rows - n_well_formed, NULL) AS n_malformed",
        )
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    fields = {
        column: F.nullif(unquote(F.get("fields", f"{column}_at")), F.lit(""))
        for _, column, _ in REQUIRED_COLUMNS
    }
    return evaluate_once(lines, fields=split_fields(F.col("line"))).withColumns(fields)


def with_body_digest(logs: DataFrame) -> DataFrame:
    """Replace ``body`` with the length and SHA-256 of its UTF-8 bytes."""
    return logs.selectExpr(
        "* EXCEPT (body)",
        "bigint(octet_length(body)) AS body_bytes",
        "sha2(body, 256) AS body_sha256",
    )
