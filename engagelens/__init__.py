"""Spark analytics for course engagement: how forum activity relates to marks, course drivers,
course embeddings, case-curve time series and date-of-life arithmetic over whole tables."""
