"""Entity resolution for duplicate customer accounts and category spelling variants."""
