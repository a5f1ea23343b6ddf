-- One row per day of the calendar.
SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date, year(d)::INT AS year,
       quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_name, day(d)::INT AS day,
       (dayofweek(d) + 1)::INT AS day_of_week_num, dayname(d) AS day_of_week_name,
       printf('%d-W%02d', isoyear(d), week(d)) AS iso_week, strftime(d, '%Y%U')::INT AS year_week_id
FROM generate_series(TIMESTAMP '1990-01-01', TIMESTAMP '2030-12-30', INTERVAL 1 DAY) AS days(d)
