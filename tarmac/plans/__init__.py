"""The warehouse and the jobs that load feeds through the bronze, silver and gold layers."""
