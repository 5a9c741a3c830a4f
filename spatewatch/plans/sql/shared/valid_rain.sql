SELECT * FROM dated_deliveries WHERE obs_date IS NOT NULL
