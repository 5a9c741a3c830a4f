SELECT * FROM any_storm_days
