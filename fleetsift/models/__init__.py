"""Models trained on the logs and the software inventory."""
