"""Train, test, explain and apply the resignation model."""
