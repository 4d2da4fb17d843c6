"""Profiling, cleaning, feature engineering and conversion labelling for site visits."""
