SELECT * FROM silver_airports
