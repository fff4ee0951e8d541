"""Models for imputing missing source data and summarizing large datasets."""
