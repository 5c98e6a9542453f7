SELECT
    date_key, full_date, day_of_week, day_name, week_num, month_num, month_name, month_label,
    quarter, year, fiscal_period, is_weekend, is_holiday
FROM silver_date_dim
