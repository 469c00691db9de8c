"""Statistical models of hosts: baselines, trends, forecasts, clusters and peers."""
