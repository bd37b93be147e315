"""Models trained on trip data, with backtests on held-out data."""
