-- Title case: strip Unicode white space, then upper-case each letter at the start or after a
-- non-letter and lower-case every other letter.
-- Per cleaned region: officers, approved loans and amount, share held by the three largest
-- books, and the Herfindahl index of officer shares.
WITH l AS (SELECT DISTINCT * FROM loans WHERE loan_status IS NOT NULL AND loan_status <> 'Denied'),
book AS (
    SELECT officer_id, count(*) AS n, CAST(sum(loan_amount) * 100 AS HUGEINT) AS amt FROM l GROUP BY officer_id
),
o AS (SELECT officer_id, array_to_string(list_transform(string_split(regexp_replace(region, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), lambda c, i: CASE WHEN i = 1 OR NOT
           regexp_matches(string_split(regexp_replace(region, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')[i - 1], '^\p{L}$') THEN upper(c) ELSE lower(c) END), '') AS region FROM loan_officer),
j AS (
    SELECT o.region, book.officer_id, book.n, book.amt,
           sum(book.amt) OVER (PARTITION BY o.region) AS total,
           row_number() OVER (PARTITION BY o.region ORDER BY book.amt DESC NULLS LAST, book.officer_id) AS rk
    FROM book JOIN o ON book.officer_id = o.officer_id
),
g AS (
    SELECT region, count(*) AS officers, sum(n) AS approved_loans, any_value(total) AS total,
           sum(CASE WHEN rk <= 3 THEN amt END) AS top3,
           sum(pow(CAST(amt AS DOUBLE) / CAST(total AS DOUBLE), 2)) AS hhi
    FROM j GROUP BY region
)
SELECT region, officers, CAST(approved_loans AS BIGINT) AS approved_loans,
       CAST(total / 100.0 AS DECIMAL(22, 2)) AS approved_amount,
       CASE WHEN total = 0 THEN NULL ELSE ((20000 * top3 + total) // (2 * total)) / 100.0 END AS top_share_pct,
       round(hhi, 4) AS hhi
FROM g
ORDER BY region
