"""DuckDB reference queries for the ingest jobs."""

from dealcast.jobs.features_sql import TARGET_SQL
from dealcast.schema import DEAL_ATTRIBUTES
from dealcast.sources.csv_lines import EXPORTS, export_columns

# SQL templates that parse a string into each data type; "@" is the input placeholder.
_PARSE_TEMPLATES = {
    "string": "@",
    "bigint": "CASE WHEN @ SIMILAR TO '[+-]?[0-9]+' THEN try_cast(@ AS BIGINT) END",
    "double": """
        CASE WHEN @ SIMILAR TO '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'
                  AND isfinite(try_cast(@ AS DOUBLE)) THEN try_cast(@ AS DOUBLE) END""",
    "timestamp_ntz": """
        CASE WHEN @ SIMILAR TO '[0-9]{4}(-[0-9]{2}){2}([ T][0-9:]{8})?' AND @ NOT LIKE '0000%'
             THEN try_strptime(replace(@, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END""",
    "boolean": """
        CASE WHEN lower(@) IN ('1', 'true') THEN true
             WHEN lower(@) IN ('0', 'false') THEN false END""",
}


def typed_lines_sql(file_name: str) -> str:
    """Build a query that parses an export's non-empty lines.

    Each row has an ``accepted`` flag, the typed columns and their raw ``*_text`` values.
    """
    columns = export_columns(file_name)
    text_exprs = (
        f"texts[list_position(names, '{name}')] AS {name}_text" for name in columns
    )
    typed_exprs = (
        f"{_PARSE_TEMPLATES[dtype].replace('@', f'{name}_text')} AS {name}"
        for name, dtype in columns.items()
    )
    return f"""
SELECT line_id, accepted, {", ".join(text_exprs)}, {", ".join(typed_exprs)}
FROM (
    SELECT line_id, string_split(header_text, ',') AS names,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS fields,
           array_to_string(fields, ',') = line_text AND len(fields) <= len(names) AS accepted,
           [IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN fields] AS unquoted,
           [IF(f IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL', 'None'), NULL, f) FOR f IN unquoted]
               AS texts
    FROM crm_csv_lines WHERE file_name = '{file_name}' AND line_text <> ''
)
"""


def _parse_failed_sql(name: str) -> str:
    return f"({name}_text IS NOT NULL AND {name} IS NULL)"


def _export_profile_sql(file_name: str) -> str:
    column_queries = (f"""
        SELECT '{file_name}' AS file_name, '{name}' AS column_name,
               count(*) FILTER (accepted) AS n_accepted,
               count(*) FILTER (NOT accepted) AS n_rejected,
               count(*) FILTER (accepted AND {name}_text IS NULL) AS n_missing,
               count(*) FILTER (accepted AND {_parse_failed_sql(name)}) AS n_unparsed
        FROM typed HAVING count(*) > 0""" for name in export_columns(file_name))
    typed_cte = f"typed AS MATERIALIZED ({typed_lines_sql(file_name)})"
    return f"(WITH {typed_cte} {' UNION ALL '.join(column_queries)})"


EXPORT_PROFILE_SQL = " UNION ALL ".join(map(_export_profile_sql, EXPORTS))

_DEAL_FIELDS = ("id", *DEAL_ATTRIBUTES)

OPPORTUNITY_RECORDS_SQL = f"""
SELECT line_id, {", ".join(_DEAL_FIELDS)}, {TARGET_SQL} AS target,
       {" + ".join(f"{_parse_failed_sql(name)}::INT" for name in _DEAL_FIELDS)} AS n_unparsed
FROM ({typed_lines_sql("opportunity.csv")}) WHERE accepted
"""
