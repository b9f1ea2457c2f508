WITH day AS (
    SELECT landed_at::DATE AS valid_from FROM profile_lines UNION SELECT landed_at::DATE FROM transaction_lines
),
profile AS (
    SELECT valid_from, customer_id, max({signup_date: signup_date, email: email, is_valid: is_valid}) AS winner
    FROM day JOIN profile_record ON landed_at::DATE <= valid_from
    GROUP BY ALL
),
sale AS (
    SELECT valid_from, max({c: raw_category, d: transaction_date, a: raw_amount, customer_id: customer_id,
                            amount: CASE WHEN is_valid THEN exact_amount END}) AS winner
    FROM day JOIN transaction_record ON landed_at::DATE <= valid_from
    GROUP BY valid_from, transaction_id
),
spent AS (
    SELECT valid_from, winner.customer_id, round(sum(winner.amount), 2)::DOUBLE AS total_spending FROM sale GROUP BY ALL
),
change AS (
    SELECT customer_id, valid_from, CASE WHEN winner.is_valid THEN winner.email END AS email, total_spending
    FROM profile LEFT JOIN spent USING (customer_id, valid_from)
    WINDOW by_day AS (PARTITION BY customer_id ORDER BY valid_from)
    QUALIFY email IS DISTINCT FROM lag(email) OVER by_day
        OR total_spending IS DISTINCT FROM lag(total_spending) OVER by_day
)
SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       email, total_spending
FROM change
QUALIFY email IS NOT NULL
