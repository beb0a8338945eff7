"""Taxi trip analytics: demand, prices, drivers and their cars. Input rows are not deduplicated."""
