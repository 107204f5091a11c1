SELECT * FROM silver_passengers
