SELECT *, count(*) OVER (PARTITION BY synonym) AS food_count
FROM (
    SELECT DISTINCT regexp_replace(piece, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS synonym, id AS food_id, name_zh
    FROM (SELECT *, unnest(regexp_split_to_array(alias, '[,，、;]')) AS piece FROM foods)
)
WHERE synonym <> '' AND synonym IS DISTINCT FROM name_zh
