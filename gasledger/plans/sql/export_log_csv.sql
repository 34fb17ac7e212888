SELECT * FROM gas_revisions
