-- Day calendar from (first sales month - 3 months) to 2024-06-30.
WITH bounds AS (
    SELECT CAST(date_trunc('month', min(try_cast(nullif(trim(create_date), '') AS DATE))) - INTERVAL 3 MONTH AS DATE) AS a
    FROM sales_extract
), days AS (
    SELECT CAST(unnest(generate_series(a, DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS data_date FROM bounds
)
SELECT data_date, CAST(day(data_date) AS INTEGER) AS day, CAST(month(data_date) AS INTEGER) AS month,
       CAST(year(data_date) AS INTEGER) AS year, CAST(dayofweek(data_date) AS INTEGER) AS dow,
       CAST(date_trunc('week', data_date) AS DATE) AS start_of_week,
       CAST(date_trunc('month', data_date) AS DATE) AS start_of_month
FROM days
