"""Model training and evaluation for any table of numeric columns."""
