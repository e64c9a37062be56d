WITH RECURSIVE people AS (
    SELECT registration_id AS id, regexp_replace(lower(full_name), '[\s\x{A0}]+', '', 'g') AS name, birth_date,
           nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone
    FROM registrations
),
agree AS (
    SELECT a.id, b.id AS other FROM people a JOIN people b
    ON CAST(levenshtein(a.name, b.name) <= 2 AS INTEGER) + CAST(coalesce(a.birth_date = b.birth_date, false) AS INTEGER)
       + CAST(coalesce(a.phone = b.phone, false) AS INTEGER) >= 2
),
reached AS (
    SELECT id, id AS other FROM people
    UNION
    SELECT r.id, a.other FROM reached r JOIN agree a ON r.other = a.id
)
SELECT id AS registration_id, min(other) AS person_id, count(*) AS registrations FROM reached GROUP BY id
