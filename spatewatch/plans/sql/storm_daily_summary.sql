SELECT * FROM region_storm_days
