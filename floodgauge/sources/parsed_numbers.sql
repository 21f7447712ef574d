-- The integer and decimal fields of a split line f, null where malformed; part of a select list.
[CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN try_cast(x AS BIGINT) END
    FOR x IN [f[5], f[8], f[9], f[10]]] AS whole,
[CASE WHEN regexp_full_match(x, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(trim(x) AS DOUBLE)) THEN try_cast(trim(x) AS DOUBLE) END
    FOR x IN [f[1], f[13], f[15], f[31]]] AS decimals
