"""Column expressions shared by all jobs. Everything here is a native Spark
expression, so it stays inside whole-stage code generation."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space as Python's ``str.strip`` removes it: ASCII space and
# controls, the information separators, NEL, no-break space and the Unicode
# space separators.
_WS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
OUTER_WHITESPACE = rf"^{_WS}+|{_WS}+$"

# Label values naming DDoS traffic (lower-case), as the audit classifies them.
DDOS_LABELS = (
    "dns", "drdos_dns", "ldap", "drdos_ldap", "mssql", "drdos_mssql",
    "netbios", "drdos_netbios", "ntp", "drdos_ntp", "portmap", "drdos_portmap",
    "snmp", "drdos_snmp", "syn", "tftp", "udp", "drdos_udp", "udplag",
    "udp-lag", "webddos",
)

# <family>-<split>.parquet; split matched ignoring case.
FILE_NAME_PATTERN = r"^(.+)-((?i:training|testing))$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Trim outer Unicode white space (tab, no-break space, ...) like ``str.strip``."""
    return F.regexp_replace(col_of(c), OUTER_WHITESPACE, "")


def lower_case(c) -> Column:
    """Text in lower case.

    The first call of ``lower`` in a JVM sets up case tables for all of
    Unicode, which took up to 30 s. Only texts with other than ASCII
    characters need it."""
    text = col_of(c)
    ascii_only = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.lower(text)).otherwise(ascii_only)


def clean_label(c) -> Column:
    """Label trimmed of outer Unicode white space and lower-cased (null stays null)."""
    return lower_case(strip_unicode(c))


def label_binary(c="label") -> Column:
    """0 when the cleaned label is 'benign', else 1 (null labels included), as tinyint."""
    return F.when(clean_label(c) == "benign", F.lit(0)).otherwise(F.lit(1)).cast("tinyint")


def label_category(c="label") -> Column:
    """benign_traffic / ddos_traffic / another_label from a raw label."""
    v = clean_label(c)
    return (F.when(v.isNull(), F.lit("another_label"))
            .when(v == "benign", F.lit("benign_traffic"))
            .when(v.isin(*DDOS_LABELS) | v.contains("ddos") | v.startswith("drdos"),
                  F.lit("ddos_traffic"))
            .otherwise(F.lit("another_label")))


def file_stem(c="source_file") -> Column:
    """File name without a trailing '.parquet' (any case)."""
    return F.regexp_replace(col_of(c), r"(?i)\.parquet$", "")


def file_family(c="source_file") -> Column:
    """Attack family: text before the last '-' when the stem reads <family>-<split>, else null."""
    stem = file_stem(c)
    return F.when(stem.rlike(FILE_NAME_PATTERN), F.regexp_extract(stem, FILE_NAME_PATTERN, 1))


def file_split(c="source_file") -> Column:
    """'training' / 'testing' (lower-case) from the file name, else null."""
    stem = file_stem(c)
    return F.when(stem.rlike(FILE_NAME_PATTERN), lower_case(F.regexp_extract(stem, FILE_NAME_PATTERN, 2)))


def is_finite(c) -> Column:
    """True for a value that is neither null, NaN nor +/-Inf."""
    x = col_of(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_or_null(c) -> Column:
    """The value as double when finite, else null: the form every statistic uses."""
    x = col_of(c).cast("double")
    return F.when(is_finite(x), x)


def is_pos_inf(c) -> Column:
    return col_of(c).cast("double") == F.lit(float("inf"))


def is_neg_inf(c) -> Column:
    return col_of(c).cast("double") == F.lit(float("-inf"))


def is_nan_value(c) -> Column:
    """NaN but not null."""
    x = col_of(c).cast("double")
    return x.isNotNull() & F.isnan(x)


def safe_div(num, den, zero=0.0) -> Column:
    """num / den, or ``zero`` (possibly None) when den is 0 or null."""
    n, d = col_of(num).cast("double"), col_of(den).cast("double")
    fallback = F.lit(zero).cast("double")
    return F.when(d.isNull() | (d == 0), fallback).otherwise(n / d)


def count_if(cond: Column) -> Column:
    """Number of rows where cond holds, as bigint (0 on empty input)."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A string literal for SQL text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_finite_or_null(name: str) -> str:
    """SQL text of :func:`finite_or_null` for one column.

    Wide projections (one expression per flow statistic) are written as SQL
    text: one parse on the JVM instead of thousands of small client calls."""
    v = f"CAST({ident(name)} AS DOUBLE)"
    return f"CASE WHEN isnan({v}) OR abs({v}) = double('inf') THEN NULL ELSE {v} END"


def stack_columns(columns: list[str], value_sql=None, name_col="column",
                  value_col="value", with_position=True) -> Column:
    """An ``inline`` generator that unpivots columns into (position, column, value) rows.

    ``value_sql`` maps a column name to the SQL text of its value (default: cast to double).
    """
    value_sql = value_sql or (lambda c: f"CAST({ident(c)} AS DOUBLE)")
    fields = []
    for i, c in enumerate(columns, start=1):
        pos = f"{i} AS position, " if with_position else ""
        fields.append(f"struct({pos}{sql_string(c)} AS {ident(name_col)}, "
                      f"{value_sql(c)} AS {ident(value_col)})")
    return F.expr(f"inline(array({', '.join(fields)}))")


def finite_cells(df: DataFrame, columns: list[str], keys: list[str] | None = None) -> DataFrame:
    """Unpivot ``columns`` to (keys..., position, column, value), with non-finite values as null.

    Values are tested after the unpivot, so the generated code holds one test
    and not one for each column."""
    cells = df.selectExpr(*[ident(k) for k in keys or []],
                          f"posexplode(array({', '.join(f'CAST({ident(c)} AS DOUBLE)' for c in columns)})) AS (_index, value)")
    position = F.col("_index") + 1
    return cells.select(*[F.col(ident(k)) for k in keys or []], position.alias("position"),
                        F.element_at(F.array(*[F.lit(c) for c in columns]), position).alias("column"), finite_or_null("value").alias("value"))


def sql_sum_of(terms: list[str]) -> str:
    """SQL text adding up integer terms (0 for none)."""
    return " + ".join(terms) if terms else "0"
