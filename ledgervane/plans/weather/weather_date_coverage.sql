SELECT min(wx_date) AS first_date, max(wx_date) AS last_date, count(*) AS row_count FROM {{zip_weather}}
