"""Models trained on the event feeds. Predictions use only events before their cutoff."""
