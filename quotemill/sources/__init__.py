"""Data sources: the exchange API, its fetch log, the dump inbox, the landing zone and the stored tables."""
