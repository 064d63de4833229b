"""The merge classifier and other models trained on repository activity."""
