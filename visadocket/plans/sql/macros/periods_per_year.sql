(CASE WHEN $1 ILIKE '%hour%' THEN 2080 WHEN $1 ILIKE '%week%' THEN 52 WHEN $1 ILIKE '%bi%' THEN 26
    WHEN $1 ILIKE '%month%' THEN 12 WHEN $1 ILIKE '%year%' THEN 1 END)
