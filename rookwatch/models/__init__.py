"""Models fitted to game data: classification, clustering, anomaly and change point detection."""
