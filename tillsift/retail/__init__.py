"""Table definitions, cleansing rules and check suites specific to the retail feed."""
