"""Statistical models fitted on the sales fact table, and their evaluation metrics."""
