SELECT * FROM daily_airline_revenue
