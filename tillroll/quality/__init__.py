"""Data quality audits of the raw feeds and silver: rejected rows and issues left after cleaning."""
