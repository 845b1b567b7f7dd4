SELECT row_id, fl_date, day_period, dep_hour, season, is_weekend, is_holiday, near_holiday
FROM {{build_feature_table}}
