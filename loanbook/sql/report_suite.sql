-- Rows written for each of the six portfolio reports.
SELECT 'default_rate_by_segment' AS report, count(*) AS rows_written FROM (
    WITH l AS (SELECT DISTINCT * FROM loans),
    j AS (
        SELECT l.loan_type,
               CASE WHEN a.annual_income < 300000 THEN '< 3L'
                    WHEN a.annual_income < 600000 THEN '3L-6L'
                    WHEN a.annual_income < 1000000 THEN '6L-10L'
                    WHEN a.annual_income < 2000000 THEN '10L-20L'
                    ELSE '> 20L' END AS income_band,
               l.default_flag, l.loan_amount
        FROM l JOIN applicants a ON l.applicant_id = a.applicant_id
    ),
    g AS (
        SELECT loan_type, income_band, count(*) AS total_loans,
               count(*) FILTER (WHERE default_flag) AS total_defaults,
               CAST(sum(loan_amount) * 100 AS HUGEINT) AS cents, count(loan_amount) AS n_amt
        FROM j GROUP BY loan_type, income_band
    )
    SELECT loan_type, income_band, total_loans, total_defaults,
           ((20000 * total_defaults + total_loans) // (2 * total_loans)) / 100.0 AS default_rate_pct,
           CASE WHEN n_amt = 0 THEN NULL
                WHEN cents < 0 THEN -((2 * (-cents) + n_amt) // (2 * n_amt)) / 100.0
                ELSE ((2 * cents + n_amt) // (2 * n_amt)) / 100.0 END AS avg_loan_amount
    FROM g
    ORDER BY default_rate_pct DESC
)
UNION ALL
SELECT 'credit_band_analysis' AS report, count(*) AS rows_written FROM (
    WITH l AS (SELECT DISTINCT * FROM loans),
    j AS (
        SELECT CASE WHEN b.credit_score < 500 THEN '1. Very Poor (< 500)'
                    WHEN b.credit_score < 600 THEN '2. Poor (500-599)'
                    WHEN b.credit_score < 700 THEN '3. Fair (600-699)'
                    WHEN b.credit_score < 750 THEN '4. Good (700-749)'
                    ELSE '5. Excellent (750+)' END AS credit_band,
               l.default_flag, l.interest_rate
        FROM l JOIN credit_bureau b ON l.applicant_id = b.applicant_id
    ),
    g AS (
        SELECT credit_band, count(*) AS total_loans, count(*) FILTER (WHERE default_flag) AS defaults,
               CAST(sum(interest_rate) * 100 AS HUGEINT) AS r, count(interest_rate) AS rn
        FROM j GROUP BY credit_band
    ),
    w AS (
        SELECT *, sum(defaults) OVER (ORDER BY credit_band) AS running, sum(defaults) OVER () AS alld FROM g
    )
    SELECT credit_band, total_loans, defaults,
           ((20000 * defaults + total_loans) // (2 * total_loans)) / 100.0 AS default_rate_pct,
           CASE WHEN rn = 0 THEN NULL ELSE ((2 * r + rn) // (2 * rn)) / 100.0 END AS avg_interest_rate,
           CAST(running AS BIGINT) AS running_total_defaults,
           CASE WHEN alld = 0 THEN NULL ELSE ((20000 * running + alld) // (2 * alld)) / 100.0 END AS cumulative_default_pct
    FROM w
    ORDER BY credit_band
)
UNION ALL
SELECT 'officer_performance' AS report, count(*) AS rows_written FROM (
    WITH l AS (SELECT DISTINCT * FROM loans WHERE loan_status IS NOT NULL AND loan_status <> 'Denied'),
    g AS (
        SELECT o.officer_id, o.full_name AS officer_name, o.region, count(*) AS total_approved,
               count(*) FILTER (WHERE l.default_flag) AS defaults,
               CAST(sum(l.loan_amount) * 100 AS HUGEINT) AS amt, count(l.loan_amount) AS amt_n,
               CAST(sum(l.interest_rate) * 100 AS HUGEINT) AS r, count(l.interest_rate) AS rn
        FROM l JOIN loan_officer o ON l.officer_id = o.officer_id
        GROUP BY o.officer_id, o.full_name, o.region
    ),
    s AS (
        SELECT officer_name, region, total_approved, defaults,
               ((20000 * defaults + total_approved) // (2 * total_approved)) / 100.0 AS default_rate_pct,
               CASE WHEN amt_n = 0 THEN NULL
                    WHEN amt < 0 THEN -((2 * (-amt) + amt_n) // (2 * amt_n)) / 100.0
                    ELSE ((2 * amt + amt_n) // (2 * amt_n)) / 100.0 END AS avg_loan_size,
               CASE WHEN rn = 0 THEN NULL ELSE ((2 * r + rn) // (2 * rn)) / 100.0 END AS avg_interest_rate
        FROM g
    )
    SELECT *, CAST(rank() OVER (PARTITION BY region ORDER BY default_rate_pct DESC) AS INTEGER) AS risk_rank_in_region
    FROM s
    ORDER BY region, risk_rank_in_region
)
UNION ALL
SELECT 'repayment_behavior' AS report, count(*) AS rows_written FROM (
    WITH l AS (SELECT DISTINCT * FROM loans),
    r AS (SELECT DISTINCT * FROM repayments),
    p AS (
        SELECT l.loan_id, l.loan_type, l.default_flag, count(*) AS payments,
               count(*) FILTER (WHERE r.payment_status = 'Paid') AS on_time,
               count(*) FILTER (WHERE r.payment_status = 'Late') AS late,
               count(*) FILTER (WHERE r.payment_status = 'Missed') AS missed
        FROM l JOIN r ON l.loan_id = r.loan_id
        GROUP BY l.loan_id, l.loan_type, l.default_flag
    ),
    q AS (SELECT *, (20000 * missed + payments) // (2 * payments) AS rate_h FROM p)
    SELECT loan_type, default_flag, count(*) AS loan_count,
           ((20 * sum(payments) + count(*)) // (2 * count(*))) / 10.0 AS avg_payments_made,
           ((20 * sum(on_time) + count(*)) // (2 * count(*))) / 10.0 AS avg_on_time,
           ((20 * sum(late) + count(*)) // (2 * count(*))) / 10.0 AS avg_late,
           ((20 * sum(missed) + count(*)) // (2 * count(*))) / 10.0 AS avg_missed,
           ((2 * sum(rate_h) + count(*)) // (2 * count(*))) / 100.0 AS avg_missed_rate_pct
    FROM q
    GROUP BY loan_type, default_flag
    ORDER BY loan_type, default_flag DESC
)
UNION ALL
SELECT 'rolling_default_trend' AS report, count(*) AS rows_written FROM (
    WITH l AS (SELECT DISTINCT * FROM loans),
    m AS (
        SELECT CAST(date_trunc('month', application_date) AS DATE) AS loan_month, count(*) AS total_loans,
               count(*) FILTER (WHERE default_flag) AS defaults
        FROM l GROUP BY 1
    ),
    h AS (SELECT *, (20000 * defaults + total_loans) // (2 * total_loans) AS rate_h FROM m),
    w AS (
        SELECT *,
               sum(rate_h) OVER (ORDER BY loan_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
               count(*) OVER (ORDER BY loan_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS c3
        FROM h
    )
    SELECT loan_month, total_loans, defaults, rate_h / 100.0 AS default_rate_pct,
           ((2 * s3 + c3) // (2 * c3)) / 100.0 AS rolling_3m_default_rate
    FROM w
    ORDER BY loan_month
)
UNION ALL
SELECT 'high_risk_applicants' AS report, count(*) AS rows_written FROM (
    WITH c AS (
        SELECT a.applicant_id, a.full_name, a.employment_type, a.annual_income, b.credit_score, b.bureau_id,
               b.missed_payments_count, b.bankruptcies,
               CAST(b.total_existing_debt * 100 AS HUGEINT) AS debt_c, CAST(a.annual_income * 100 AS HUGEINT) AS inc_c
        FROM applicants a JOIN credit_bureau b ON a.applicant_id = b.applicant_id
    ),
    d AS (
        SELECT *,
               CASE WHEN debt_c IS NULL OR inc_c IS NULL OR inc_c = 0 THEN NULL
                    WHEN (debt_c < 0) <> (inc_c < 0)
                        THEN -((2 * abs(debt_c) * 10000 + abs(inc_c)) // (2 * abs(inc_c))) / 10000.0
                    ELSE ((2 * abs(debt_c) * 10000 + abs(inc_c)) // (2 * abs(inc_c))) / 10000.0 END AS dti_ratio
        FROM c
    ),
    f AS (
        SELECT *,
               CAST(coalesce(credit_score < 600, false) AS INTEGER)
             + CAST(coalesce(dti_ratio > 0.4, false) AS INTEGER)
             + CAST(coalesce(missed_payments_count > 2, false) AS INTEGER)
             + CAST(coalesce(bankruptcies > 0, false) AS INTEGER)
             + CAST(coalesce(annual_income < 300000, false) AS INTEGER) AS total_risk_flags
        FROM d
    ),
    r AS (SELECT *, rank() OVER (ORDER BY total_risk_flags DESC, credit_score ASC NULLS LAST) AS rk FROM f)
    SELECT applicant_id, full_name, employment_type, annual_income, credit_score, dti_ratio,
           missed_payments_count, bankruptcies, total_risk_flags,
           CASE WHEN total_risk_flags >= 4 THEN 'Very High' WHEN total_risk_flags = 3 THEN 'High'
                WHEN total_risk_flags = 2 THEN 'Medium' ELSE 'Low' END AS risk_tier,
           CAST(rk AS INTEGER) AS overall_risk_rank
    FROM r
    ORDER BY total_risk_flags DESC, credit_score ASC NULLS LAST, applicant_id, bureau_id
    LIMIT 50
)
