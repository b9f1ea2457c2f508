WITH RECURSIVE spelling AS MATERIALIZED (
    SELECT category, count(*) AS transactions, sum(exact_amount) AS total,
           lower(regexp_replace(category, '[^a-zA-Z0-9]', '', 'g')) AS bare
    FROM stored_transaction
    WHERE category IS NOT NULL
    GROUP BY category
),
link AS MATERIALIZED (
    SELECT DISTINCT a.bare, b.bare AS other
    FROM spelling a JOIN spelling b ON length(a.bare) BETWEEN length(b.bare) - 1 AND length(b.bare) + 1
    WHERE CASE WHEN a.bare <> b.bare AND least(length(a.bare), length(b.bare)) >= 5
               THEN levenshtein(a.bare, b.bare) = 1 END
),
reach(category, transactions, bare) AS (
    SELECT category, transactions, bare FROM spelling
    UNION
    SELECT category, transactions, other FROM reach JOIN link USING (bare)
)
SELECT reach.category, reach.transactions,
       first(member.category ORDER BY member.transactions DESC, member.category) AS canonical_category,
       count(*) AS group_size, round(sum(member.total), 2)::DOUBLE AS group_amount
FROM reach JOIN spelling member USING (bare)
GROUP BY 1, 2
