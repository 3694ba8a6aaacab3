"""Claims-domain plans: cleaning, the star schema and the reports built on it."""
