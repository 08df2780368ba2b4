"""Models trained on the reports. Training and scoring both run on Spark over the full dataset."""
