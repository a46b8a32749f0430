"""Models trained on the log and counters. Feature extraction, training and scoring run on Spark."""
