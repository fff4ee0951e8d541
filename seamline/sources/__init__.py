"""Readers for the input tables and the CSV files delivered by each region."""
