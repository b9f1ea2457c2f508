"""Analytics reports built on the profile and transaction tables."""
