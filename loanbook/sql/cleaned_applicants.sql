-- Title case: strip Unicode white space, then upper-case each letter at the start or after a
-- non-letter and lower-case every other letter.
-- Income clipped to 1.5L-1 crore, age to 18-75.
SELECT applicant_id,
       array_to_string(list_transform(string_split(regexp_replace(full_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), lambda c, i: CASE WHEN i = 1 OR NOT
           regexp_matches(string_split(regexp_replace(full_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')[i - 1], '^\p{L}$') THEN upper(c) ELSE lower(c) END), '') AS full_name,
       CASE WHEN age < 18 THEN 18 WHEN age > 75 THEN 75 ELSE age END AS age,
       gender,
       array_to_string(list_transform(string_split(regexp_replace(city, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), lambda c, i: CASE WHEN i = 1 OR NOT
           regexp_matches(string_split(regexp_replace(city, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')[i - 1], '^\p{L}$') THEN upper(c) ELSE lower(c) END), '') AS city,
       array_to_string(list_transform(string_split(regexp_replace(states, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), lambda c, i: CASE WHEN i = 1 OR NOT
           regexp_matches(string_split(regexp_replace(states, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')[i - 1], '^\p{L}$') THEN upper(c) ELSE lower(c) END), '') AS states,
       employment_type,
       CAST(CASE WHEN annual_income < 150000 THEN 150000 WHEN annual_income > 10000000 THEN 10000000
                 ELSE annual_income END AS DECIMAL(12, 2)) AS annual_income,
       education_level, years_employed, marital_status
FROM applicants
