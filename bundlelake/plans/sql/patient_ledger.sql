-- Charges and payments of each patient in order, with the balance after each line.
WITH lines AS (
    SELECT CASE resource_type WHEN 'Claim' THEN 'charge' ELSE 'payment' END AS line_type, resource_id AS source_id,
           regexp_extract(json_extract_string(resource, '$.patient.reference'), '([^/:|]*)$', 1) AS patient_id,
           TRY_CAST(json_extract_string(resource, '$.created') AS TIMESTAMPTZ) AS posted_at,
           CASE resource_type WHEN 'Claim' THEN json_extract(resource, '$.total')
                              ELSE json_extract(resource, '$.payment.amount') END AS money,
           json_extract_string(resource, '$.billablePeriod.start') || '-'
               || json_extract_string(resource, '$.billablePeriod.end') AS period_text
    FROM staged_resources
    WHERE resource_type IN ('Claim', 'ExplanationOfBenefit')
), amounts AS (
    SELECT *, CAST(CAST(json_extract_string(money, '$.value') AS DECIMAL(30, 8)) AS DECIMAL(18, 2))
              * CASE line_type WHEN 'charge' THEN 1 ELSE -1 END AS amount
    FROM lines
    WHERE patient_id IS NOT NULL
)
SELECT patient_id, line_type, source_id, posted_at, CAST(amount AS DECIMAL(18, 2)) AS amount, period_text,
       row_number() OVER w AS line_no, CAST(coalesce(sum(amount) OVER w, 0) AS DECIMAL(38, 2)) AS balance,
       -- without trailing zeros of a fraction
       regexp_replace(regexp_replace(json_extract_string(money, '$.value'), '(\.[0-9]*?)0+$', '\1'), '\.$', '') || ' '
           || json_extract_string(money, '$.currency') AS amount_text
FROM amounts
WINDOW w AS (PARTITION BY patient_id ORDER BY posted_at NULLS LAST, line_type, source_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
