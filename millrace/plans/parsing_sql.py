"""DuckDB expressions for the strict text parsers, shared by the jobs' SQL."""


def integer(expr: str, sql_type: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def finite_decimal(expr: str) -> str:
    is_valid_format = (
        rf"regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    cast_expr = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN {is_valid_format} AND isfinite({cast_expr}) THEN {cast_expr} END"


def plain_number(expr: str, unit: str = "") -> str:
    return rf"try_cast(regexp_extract({expr}, '^(\d+(\.\d+)?){unit}$', 1) AS DOUBLE)"


def tokens(expr: str, separators: str = " ") -> str:
    return f"regexp_extract_all({expr}, '[^{separators}]+')"
