SELECT request_id,
       CASE WHEN length(term) >= 3 THEN translate(lower(replace(term, 'İ', chr(1))), 'ςµſ' || chr(1), 'σμsİ')
            ELSE translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS term
FROM (
    SELECT request_id, regexp_replace(term, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS term
    FROM catalog_requests WHERE kind = 'search'
)
