SELECT p.*, round(sum(t.exact_amount), 2)::DOUBLE AS total_spending
FROM stored_profiles p LEFT JOIN stored_transaction t USING (customer_id)
GROUP BY ALL
ORDER BY total_spending DESC NULLS LAST
