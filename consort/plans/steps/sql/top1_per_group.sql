SELECT * FROM ${representative_pair}
