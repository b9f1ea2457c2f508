SELECT category, year(date)::INTEGER AS calendar_year,
       round(sum(exact_amount) FILTER (month(date) = 1), 2)::DOUBLE AS m01,
       round(sum(exact_amount) FILTER (month(date) = 2), 2)::DOUBLE AS m02,
       round(sum(exact_amount) FILTER (month(date) = 3), 2)::DOUBLE AS m03,
       round(sum(exact_amount) FILTER (month(date) = 4), 2)::DOUBLE AS m04,
       round(sum(exact_amount) FILTER (month(date) = 5), 2)::DOUBLE AS m05,
       round(sum(exact_amount) FILTER (month(date) = 6), 2)::DOUBLE AS m06,
       round(sum(exact_amount) FILTER (month(date) = 7), 2)::DOUBLE AS m07,
       round(sum(exact_amount) FILTER (month(date) = 8), 2)::DOUBLE AS m08,
       round(sum(exact_amount) FILTER (month(date) = 9), 2)::DOUBLE AS m09,
       round(sum(exact_amount) FILTER (month(date) = 10), 2)::DOUBLE AS m10,
       round(sum(exact_amount) FILTER (month(date) = 11), 2)::DOUBLE AS m11,
       round(sum(exact_amount) FILTER (month(date) = 12), 2)::DOUBLE AS m12,
       round(sum(exact_amount), 2)::DOUBLE AS year_total
FROM stored_transaction
WHERE date IS NOT NULL
GROUP BY 1, 2
