WITH RECURSIVE covers AS (
    SELECT item, source, list(DISTINCT dest) AS dests FROM (${offers_in_reach}) GROUP BY ALL
),
picks (item, pick, source, newly_covered, covered) AS (
    SELECT DISTINCT item, 0, NULL::VARCHAR, 0::BIGINT, []::VARCHAR[] FROM covers
    UNION ALL
    SELECT item, pick + 1, c.source, len(list_distinct(covered || dests)) - len(covered) AS gain,
           list_distinct(covered || dests)
    FROM picks JOIN covers c USING (item)
    WHERE gain > 0
    QUALIFY row_number() OVER (PARTITION BY item ORDER BY gain DESC, c.source) = 1
)
SELECT item, pick, source, newly_covered FROM picks WHERE pick > 0
