SELECT job_id, salary_year_avg AS original_value,
       upper(trim(salary_currency, ' ')) AS original_currency,
       if(original_currency = 'USD', 1, usd_rate)::DECIMAL(10, 6) AS conversion_rate,
       if(original_currency = 'USD', NULL, rate_date) AS conversion_date,
       round(salary_year_avg * conversion_rate, 2)::DECIMAL(28, 2) AS salary_year_avg_usd
FROM job_postings_fact
LEFT JOIN currency_rates
    ON currency_code = upper(trim(salary_currency, ' ')) AND rate_date <= job_posted_date
   AND usd_rate IS NOT NULL
WHERE salary_year_avg IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY rate_date DESC) = 1
