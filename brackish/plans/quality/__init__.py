"""Data quality audits and recovery jobs for data that curation drops, masks or mishandles."""
