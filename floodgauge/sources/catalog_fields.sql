-- Every catalogue line with its parsed fields.
SELECT line_no, line,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS port,
    lower(f[2]) AS protocol, f[3] AS description
FROM (SELECT *, string_split(rtrim(replace(line, '"', ''), ','), ',') AS f FROM port_lines)
