"""Privacy audits of masked data, and anonymized releases that reduce re-identification risk."""
