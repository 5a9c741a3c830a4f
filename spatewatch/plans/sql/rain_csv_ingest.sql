SELECT file_id, region_id, obs_date, rainfall_mm FROM rain_records WHERE obs_date IS NOT NULL
