"""Source data audits, retention reports and exploratory statistics."""
