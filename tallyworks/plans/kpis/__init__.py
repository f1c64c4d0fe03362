"""KPIs, revenue breakdowns and activity metrics."""
