"""Airline on-time data as Spark jobs: Bronze, Silver, Gold KPIs, an airline dimension and streaming loads."""
