"""Jobs that build the six clean tables and report on dropped rows and modified values."""
