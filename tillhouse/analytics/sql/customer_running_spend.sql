SELECT transaction_id, customer_id, row_number() OVER w AS purchase_number,
       round(sum(exact_amount) OVER w, 2)::DOUBLE AS running_total,
       round(sum(exact_amount) OVER (
           PARTITION BY customer_id ORDER BY epoch(moment)::BIGINT
           RANGE BETWEEN 30 * 86400 - 1 PRECEDING AND CURRENT ROW
       ), 2)::DOUBLE AS last_30_days_total,
       date_diff('second', lag(moment) OVER w, moment) AS seconds_since_previous
FROM stored_transaction
WHERE moment IS NOT NULL AND customer_id <> ''
WINDOW w AS (PARTITION BY customer_id ORDER BY moment, transaction_id)
