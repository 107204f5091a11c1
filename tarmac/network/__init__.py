"""Flight network analysis: connections, journeys and airport ranking."""
