"""Price, host and rating models trained on listing facts."""
