"""Models that predict an ad's click-through rate (CTR) from its attributes and number of active days."""
