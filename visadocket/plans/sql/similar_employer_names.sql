WITH sets AS (
    SELECT name, list_distinct([substr(name, i, 3) FOR i IN range(1, length(name) - 1)]) AS grams
    FROM (SELECT DISTINCT employer_name_norm AS name FROM enriched)
), members AS (
    SELECT name, len(grams) AS size, unnest(grams) AS gram FROM sets
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.gram = b.gram AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size HAVING similarity >= 0.8
