"""DataFrame-to-DataFrame operators: loads, weather, fact, reports and findings."""
