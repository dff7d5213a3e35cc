SELECT * FROM ${master}
