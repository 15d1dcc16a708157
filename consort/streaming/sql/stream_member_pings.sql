SELECT DISTINCT * FROM ${tag_positions}
