WITH monthly AS (
    SELECT category, month_start, round(sum(exact_amount), 2)::DOUBLE AS total_amount
    FROM stored_transaction
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
       this.total_amount / nullif(m.total_amount, 0) AS month_growth,
       this.total_amount / nullif(y.total_amount, 0) AS year_growth,
       this.total_amount / nullif(sum(this.total_amount) OVER (PARTITION BY this.month_start), 0) AS month_share
FROM monthly this
LEFT JOIN monthly m
    ON m.category IS NOT DISTINCT FROM this.category AND m.month_start + INTERVAL 1 MONTH = this.month_start
LEFT JOIN monthly y
    ON y.category IS NOT DISTINCT FROM this.category AND y.month_start + INTERVAL 1 YEAR = this.month_start
