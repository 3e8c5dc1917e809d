"""Models trained on the shop's historical data. All training and scoring runs on Spark."""
