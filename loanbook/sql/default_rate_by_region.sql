-- Title case: strip Unicode white space, then upper-case each letter at the start or after a
-- non-letter and lower-case every other letter.
-- Approved-book default rate by cleaned region and branch, with region subtotals and a total.
WITH l AS (SELECT DISTINCT * FROM loans WHERE loan_status IS NOT NULL AND loan_status <> 'Denied'),
o AS (
    SELECT officer_id,
           array_to_string(list_transform(string_split(regexp_replace(region, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), lambda c, i: CASE WHEN i = 1 OR NOT
           regexp_matches(string_split(regexp_replace(region, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')[i - 1], '^\p{L}$') THEN upper(c) ELSE lower(c) END), '') AS region,
           array_to_string(list_transform(string_split(regexp_replace(branch, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), lambda c, i: CASE WHEN i = 1 OR NOT
           regexp_matches(string_split(regexp_replace(branch, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')[i - 1], '^\p{L}$') THEN upper(c) ELSE lower(c) END), '') AS branch
    FROM loan_officer
),
g AS (
    SELECT o.region, o.branch, count(*) AS loans, count(*) FILTER (WHERE l.default_flag) AS defaults
    FROM l JOIN o ON l.officer_id = o.officer_id
    GROUP BY ROLLUP (o.region, o.branch)
)
SELECT region, branch, loans, defaults, ((20000 * defaults + loans) // (2 * loans)) / 100.0 AS default_rate_pct
FROM g
ORDER BY region NULLS LAST, branch NULLS LAST
