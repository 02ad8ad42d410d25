-- Rate keys with more than one distinct rate on one day.
SELECT source, type, from_currency, to_currency, date, count(DISTINCT exchange_rate) AS rates,
       min(exchange_rate) AS min_rate, max(exchange_rate) AS max_rate
FROM exchange_rate
GROUP BY source, type, from_currency, to_currency, date
HAVING count(DISTINCT exchange_rate) > 1
