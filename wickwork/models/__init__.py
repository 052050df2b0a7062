"""Statistical models of returns and trading, fitted on the full dataset using distributed aggregates."""
