"""Shared DuckDB SQL fragments for the reference SQL of the named queries.

The reference SQL states what a query returns as plain SQL over the input
tables (registered as views under their names); the tests compare each
query with it.
"""

from __future__ import annotations


def code(c: str) -> str:
    """A code compared ignoring case and trailing spaces."""
    return f"upper(rtrim({c}))"


def day(c: str = "date_text") -> str:
    """Lenient day-first parse: d/M/yyyy or d-M-yyyy, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"OR regexp_full_match({c}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
        f"THEN try_strptime(replace({c}, '-', '/'), '%d/%m/%Y')::DATE END"
    )


def slash_day(c: str = "date_text") -> str:
    """dd/MM/yyyy parse (one or two digit day and month), else NULL."""
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN try_strptime({c}, '%d/%m/%Y')::DATE END"
    )


def week(d: str) -> str:
    return (
        f"CASE WHEN day({d}) <= 7 THEN 'S1' WHEN day({d}) <= 14 THEN 'S2' "
        f"WHEN day({d}) <= 21 THEN 'S3' WHEN day({d}) <= 28 THEN 'S4' ELSE 'S5' END"
    )


MANAGEMENT = (
    "CASE WHEN management_type = 'GESTAO NACIONAL' AND final_channel IN ('TLV RECEPTIVO', 'TLV ATIVO', 'TLV PP') THEN 'TLV' "
    "WHEN management_type = 'GESTAO NACIONAL' AND final_channel IN ('WEB') THEN 'WEB' "
    "WHEN management_type = 'GESTAO REGIONAL' THEN region_code ELSE management_type END"
)


def enriched(source: str) -> str:
    """``source`` (a subquery over the fact) joined to both lookups, with ``management``."""
    return f"""(
        SELECT e.*, {MANAGEMENT} AS management FROM (
            SELECT f.*, {code('c.management_type')} AS management_type, {code('c.final_channel')} AS final_channel,
                   {code('r.region_code')} AS region_code
            FROM {source} AS f
            LEFT JOIN channel_map AS c ON {code('f.channel')} = {code('c.raw_channel')}
            LEFT JOIN region_map AS r ON {code('f.territory')} = {code('r.territory')}
        ) AS e
    )"""


SALES_DETAILS = "('NOVOS CLIENTES', 'MIG AQUISICAO')"
