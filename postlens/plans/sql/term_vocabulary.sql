SELECT * FROM ${vocabulary}
