"""DuckDB reference SQL for the table produced by the JSON category import."""

from cardloom.plans.common_sql import parse_integer

LOAD_CATEGORIES_JSON = f"""
    WITH files AS (
        SELECT file_name, if(json_valid(content), content, 'null') AS content
        FROM raw_category_files WHERE file_name LIKE '%.json'
    ),
    entries AS (
        SELECT file_name, generate_subscripts(json_keys(content), 1) AS place,
               unnest(json_keys(content)) AS code,
               unnest(json_extract_string(content, '$.*')) AS text
        FROM files WHERE json_type(content) = 'OBJECT'
    )
    SELECT {parse_integer("code", "BIGINT")} AS mcc_code,
           first(text ORDER BY file_name, place DESC) AS description
    FROM entries GROUP BY 1 HAVING mcc_code IS NOT NULL
"""
