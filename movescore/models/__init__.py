"""Model training, persistence, scoring and inspection."""
