-- Entries that had arrived by as_of.
SELECT * FROM ({entries}) WHERE ms <= {as_of_ms}
