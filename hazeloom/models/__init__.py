"""PM2.5 regression models and their evaluation metrics."""
