"""Models trained on bars and records. All passes over the data run in Spark."""
