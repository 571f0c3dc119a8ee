"""Models fitted to event counts: forecasting, clustering, incident scoring and count repair."""
